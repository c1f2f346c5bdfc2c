"""Detect the licenses that documents declare, in a single pass with no shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwait.llm.batches import to_list_array, to_struct_array, make_text_udf
from shelfwait.llm.license_index import LicenseIndex, tokenize_license_text
from shelfwait.llm.license_templates import Template, standard_templates

SCAN_SCHEMA = (
    "n_words long, notices array<struct<template long, label string, places long, "
    "first_word long, last_word long, coverage double, superseded boolean>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = standard_templates(),
    min_coverage: float = 0.8,
    slack: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``notices``, ``labels`` and ``score`` for each input row.

    Matching ignores case and ASCII punctuation. A template matches wherever its first key phrase
    occurs, if its other key phrases are within ``slack`` words of their expected positions and the
    words matched within that distance reach ``min_coverage`` of its weight. Rare words weigh more.

    ``notices`` has an entry per matched template: its id and ``label``, the match count
    (``places``), the 0-based start positions of the first and last match (``first_word`` and
    ``last_word``), and its best ``coverage``. It is ``superseded`` if a template with more key
    words starts at each of its match positions, as CC BY-NC is by CC BY-NC-SA. ``labels`` holds the
    sorted labels of the notices that are not superseded, and ``score`` is the best coverage.

    Texts are never truncated. A null or empty text has no words, no notices and score 0. Tied
    templates are all kept. Duplicate rows and null ids are processed like any other row, other
    columns are ignored, and empty input gives an empty result.
    """
    if not (0 < min_coverage <= 1 and slack >= 0):
        raise ValueError(
            "min_coverage must be above 0 and at most 1, and slack not negative"
        )
    names = pa.array([label for label, _ in templates], pa.string())
    scan_fn = partial(
        _scan,
        index=LicenseIndex.of(templates),
        names=names,
        slack=slack,
        min_coverage=min_coverage,
    )
    scan = make_text_udf(documents.sparkSession, scan_fn, SCAN_SCHEMA)("text")
    notices = F.col("scan.notices")
    return documents.select("doc_id", scan.alias("scan")).select(
        "doc_id",
        "scan.*",
        distinct_labels(F.filter(notices, lambda notice: ~notice["superseded"])).alias(
            "labels"
        ),
        F.coalesce(F.array_max(notices["coverage"]), F.lit(0.0)).alias("score"),
    )


def distinct_labels(notices: Column) -> Column:
    """Return the sorted distinct labels in an array of notices."""
    return F.sort_array(F.array_distinct(notices["label"]))


def _scan(
    texts: pa.Array,
    index: LicenseIndex,
    names: pa.Array,
    slack: int,
    min_coverage: float,
) -> pa.StructArray:
    words = tokenize_license_text(texts)
    blocks = [
        (0, np.zeros(0, np.int64), np.zeros(0)),
        *index.search(words, slack, min_coverage),
    ]
    block_template_ids, positions, coverages = zip(*blocks)
    template_ids = np.repeat(block_template_ids, [*map(len, positions)])
    positions = np.concatenate(positions)
    coverages = np.concatenate(coverages)

    key_word_counts = np.array([template.key_words for template in index.wordings])[
        template_ids
    ]
    _, position_ids = np.unique(positions, return_inverse=True)
    max_key_words = np.zeros(len(positions), np.int64)
    np.maximum.at(max_key_words, position_ids, key_word_counts)

    rows = words.offsets.searchsorted(positions, "right") - 1
    order = np.lexsort([positions, template_ids, rows])
    _, group_starts, counts = np.unique(
        (rows * len(names) + template_ids)[order], return_index=True, return_counts=True
    )
    first_match = order[group_starts]
    last_match = order[group_starts + counts - 1]
    notices = to_struct_array(
        template=template_ids[first_match],
        label=names.take(template_ids[first_match]),
        places=counts,
        first_word=(positions - words.offsets[rows])[first_match],
        last_word=(positions - words.offsets[rows])[last_match],
        coverage=np.maximum.reduceat(coverages[order], group_starts),
        superseded=np.logical_and.reduceat(
            (key_word_counts < max_key_words[position_ids])[order], group_starts
        ),
    )
    offsets = rows[first_match].searchsorted(np.arange(len(texts) + 1))
    return to_struct_array(
        n_words=words.counts, notices=to_list_array(notices, offsets)
    )
