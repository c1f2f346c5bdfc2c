"""Helpers for reading, deduplicating and sampling a corpus."""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Modulus for the hashes used in deterministic sampling.
SAMPLE_HASH_RANGE = 1 << 48
# Data types that Spark cannot sort.
UNORDERABLE_TYPE_PATTERN = re.compile(r"\b(map<|variant\b)")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast so that even all-null columns have the expected types."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def assign_fold(id_column: str, n_folds: int) -> Column:
    """Assign a fold reproducible outside Spark: the CRC-32 of the id string, mod ``n_folds``."""
    return F.crc32(F.col(id_column).cast("string")) % n_folds


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and keep the greatest row per id, comparing orderable columns.

    Only the ids are shuffled unless duplicates exist.
    """
    valid_df = df.filter(F.col(id_column).isNotNull())
    if valid_df.groupBy(id_column).count().filter("count > 1").isEmpty():
        return valid_df
    sort_cols = [
        valid_df[f"`{name}`"]
        for name, dtype in valid_df.dtypes
        if not UNORDERABLE_TYPE_PATTERN.search(dtype)
    ]
    max_row = F.max_by(F.struct("*"), F.struct(*sort_cols))
    return valid_df.groupBy(id_column).agg(max_row.alias("row")).select("row.*")


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Sample up to ``size`` rows of ``doc_id``, ``text`` and ``label`` by hashing the id.

    ``labels`` has columns ``doc_id`` and ``quality``. Labels other than 0 and 1 are ignored, and
    conflicting labels for a document resolve to 0.
    """
    labelled_df = (
        labels.select("doc_id", F.col("quality").cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_HASH_RANGE))
    # Downsample first so that each task does not send ``size`` rows to the final top-k task.
    fraction = min(1.0, (2 * size + 100) / max(labelled_df.count(), 1))
    sample_df = (
        labelled_df.filter(id_hash < int(fraction * SAMPLE_HASH_RANGE))
        .orderBy(id_hash, "doc_id")
        .limit(size)
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
