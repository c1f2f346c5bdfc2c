"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the corpus directory.
All stages but the last preserve their input columns, whatever their names; the last uses only
``doc_id`` and ``text``. No stage truncates text, regardless of length, and empty input produces
empty output.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from shelfwait.llm.corpus import read_table
from shelfwait.llm.jaccard_join import drop_near_duplicates
from shelfwait.llm.quality_rules import fit_quality_rules, filter_by_quality
from shelfwait.llm.queries import select_documents_by_language, build_packing_plan
from shelfwait.storage.scratch import materialize

# Languages to train on. The packing stage uses an English vocabulary.
WANTED_LANGUAGES = ("en",)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those rejected by a tree model fit on ``labels``.

    Each row is evaluated only on its full text, so duplicate rows get the same result. Texts
    exactly on the model's decision boundary are kept.
    """
    return filter_by_quality(
        docs, fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def apply_language_id(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    wanted: Collection[str] = WANTED_LANGUAGES,
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not in a ``wanted`` language.

    The classifier is trained on the ``lang`` column. A row's own label may be wrong or null, so
    filtering uses the predicted language. If no row is labeled, all rows are kept. Ties are broken
    by language name, and duplicate rows get the same result.
    """
    return select_documents_by_language(docs, wanted)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster of exact and near duplicates.

    The 80% similarity threshold is inclusive, and texts without words never match. Rows with a null
    id are dropped, and rows sharing an id are deduplicated to the one whose text sorts last.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence. Null text is treated as empty.

    Long texts are split into several chunks. Each chunk gets its own slot, including chunks of
    equal length and chunks from duplicate rows.
    """
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", apply_language_id),
    ("near_duplicates", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
