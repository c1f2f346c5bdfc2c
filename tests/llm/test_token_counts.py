"""Tests for counting tokens between EOS separators, checked against a sequential file scan."""

from __future__ import annotations

import gzip

import numpy as np
import pytest

from shelfwait.llm.queries import token_file_counts
from shelfwait.llm.token_counts import count_tokens
from tests.support.compare import collect_tuples

EOS_TOKEN_ID = 0x0102


def compute_expected_spans(ids):
    start, spans = 0, []
    for position, token_id in enumerate(ids):
        if token_id == EOS_TOKEN_ID:
            spans.append((len(spans), start, position - start, True))
            start = position + 1
    return spans + [(len(spans), start, len(ids) - start, False)] * (start < len(ids))


def collect_counts_by_filename(counts_df):
    return sorted(
        (path.rpartition("/")[2], *rest) for path, *rest in collect_tuples(counts_df)
    )


@pytest.mark.parametrize(
    ("token_bytes", "split_bytes", "block_fragments"),
    [(2, 151, 1), (4, 701, 7), (2, 10**6, 10**4)],
)
def test_merges_document_spans_across_block_boundaries(
    mounted, tmp_path, token_bytes, split_bytes, block_fragments
):
    # When adjacent, the first two ids contain the EOS id's bytes across the token boundary. The
    # next two contain the delimiter byte on which blocks are split.
    vocab = [0x0200, 0x0001, 0x000A, 0x0A0D, EOS_TOKEN_ID]
    probabilities = [0.35, 0.35, 0.1, 0.1, 0.1]
    files = {
        "ordinary": [
            *np.random.default_rng(1).choice(vocab, 500, p=probabilities).tolist(),
            EOS_TOKEN_ID,
        ],
        "one long 100%": [5, 10] * 150 + [EOS_TOKEN_ID],
        "only ends": [EOS_TOKEN_ID] * 20,
        "only cuts": [0x0A0A] * 40,
        "no end": [5] * 21,
        "tail": [5] * 6 + [EOS_TOKEN_ID, 5, 5],
        "like a byte order mark": [0xBBEF, 0x02BF, 0x0001, EOS_TOKEN_ID, 0x0A0A],
        "empty": [],
    }
    for name, ids in files.items():
        np.array(ids, f"<u{token_bytes}").tofile(tmp_path / name)
    session, input_dir = mounted
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", block_fragments)

    assert collect_counts_by_filename(
        count_tokens(session, input_dir, EOS_TOKEN_ID, token_bytes)
    ) == sorted(
        (name, *span)
        for name, ids in files.items()
        for span in compute_expected_spans(ids)
    )


def test_handles_empty_directory_and_partial_token_but_rejects_compressed_file(
    spark, tmp_path
):
    def collect_counts():
        return collect_counts_by_filename(
            token_file_counts(spark, str(tmp_path), EOS_TOKEN_ID)
        )

    assert collect_counts() == []
    (tmp_path / "cut").write_bytes(
        np.array([5, EOS_TOKEN_ID], "<u2").tobytes() + b"\x02"
    )
    assert collect_counts() == [("cut", 0, 0, 1, True), ("cut", 1, 2, 0, False)]
    (tmp_path / "packed.gz").write_bytes(gzip.compress(bytes(1_000)))
    with pytest.raises(Exception, match="packed.gz is compressed"):
        collect_counts()


def test_rejects_out_of_range_eos_id(spark, tmp_path):
    with pytest.raises(ValueError, match="70000"):
        count_tokens(spark, str(tmp_path), 70_000)
