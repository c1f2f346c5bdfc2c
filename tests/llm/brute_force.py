"""Brute-force reference implementations of the operators, and builders for small test inputs."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations
from pathlib import Path
from typing import TypeVar

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Value = TypeVar("Value")

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic texts that cover edge cases in tokenization, counting and encoding.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Padded  with   spaces ",
    "no break em\x1fspace\x00nul \x85next",
    "İstanbul ΟΔΥΣΣΕΥΣ Straße é ́mark",
    "图书馆 😀👍🏽 \U0001f9ea",
    "it's 12,345.6% <s> </s> <unk> <0x41> <|endoftext|> <|ENDOFTEXT|>",
    "line\nline\n\nline\r\n \n \nline\r",
)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def create_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "vec_id long, embedding array<double>, label int", rows)


def write_corpus_tables(corpus_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_column_by_id(source: str, table: str, column: str) -> dict[int, object]:
    arrow_table = pq.read_table(f"{source}/{table}.parquet")
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table[column].to_pylist()))


def query_corpus_table(source: str, table: str, sql: str) -> pa.Table:
    """Run a DuckDB query against one table in a corpus directory."""
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW {table} AS FROM '{source}/{table}.parquet'")
        return connection.sql(sql).to_arrow_table()


def generate_words(
    rng: random.Random, n_words: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate random words of two to eight characters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)]


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def compute_connected_components(
    values: Mapping[int, Value], is_linked: Callable[[Value, Value], bool]
) -> dict[int, tuple[int, int]]:
    """Return each node's component id (smallest reachable id) and degree by comparing all pairs."""
    parent = {node: node for node in values}
    degree = Counter()

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in combinations(values, 2):
        if is_linked(values[a], values[b]):
            degree.update((a, b))
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    return {node: (find_root(node), degree[node]) for node in values}


def compute_jaccard_components(
    texts: Mapping[int, str | None], width: int = 5, percent: int = 80
) -> dict[int, tuple[int, int, int]]:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each document id."""
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, width))) for doc_id, text in texts.items()
    }

    def is_similar(a: set, b: set) -> bool:
        if not a or not b or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        overlap = len(a & b)
        return 100 * overlap >= percent * (len(a) + len(b) - overlap)

    return {
        doc_id: (len(shingle_sets[doc_id]), *result)
        for doc_id, result in compute_connected_components(
            shingle_sets, is_similar
        ).items()
    }


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Return ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> int:
    """Return the number of sequences used by sequential best-fit decreasing bin packing."""
    remaining_capacities: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)
