"""Tests for the size of the text batches passed to each task."""

from __future__ import annotations

import pyarrow as pa
import pytest

from shelfwait.llm.batches import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, map_text_batches
from tests.support.compare import collect_tuples


@pytest.mark.parametrize("chosen", [None, 10_000_000])
def test_long_text_batches_use_default_size_unless_configured(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(BATCH_BYTES_CONFIG_KEY, chosen)
    texts = session.range(0, 2_000, numPartitions=1).selectExpr(
        "repeat('word ', 2000) AS text"
    )

    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    (max_batch_bytes,) = max(
        collect_tuples(map_text_batches(texts, measure_batch_sizes, "size long"))
    )
    assert max_batch_bytes == pytest.approx(chosen or BATCH_BYTES, rel=0.05)
