"""Queries that run the operators on a corpus directory's tables with production settings."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.distributed.skew import add_group_aggregates
from shelfwait.llm.corpus import assign_fold, read_table, tokenizer_path
from shelfwait.llm.embedding_dedup import find_near_duplicate_vectors
from shelfwait.llm.jaccard_join import jaccard_join
from shelfwait.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_by_language,
    fit_language_model,
    calibrate_min_score,
)
from shelfwait.llm.license_scan import distinct_labels, scan_licenses
from shelfwait.llm.license_templates import BASE_PHRASES
from shelfwait.llm.packing import split_into_pieces, pack_pieces
from shelfwait.llm.quality_rules import fit_quality_rules, evaluate_quality
from shelfwait.llm.quality_votes import fit_knn_quality_model, score_quality
from shelfwait.llm.revisits import resolve_revisits
from shelfwait.llm.sentence_pieces import encode_documents
from shelfwait.llm.sharding import SHARD_COLUMNS, assign_shards, write_shards
from shelfwait.llm.token_counts import count_tokens
from shelfwait.llm.vector_codes import encode_vectors, fit_codebooks
from shelfwait.llm.vectors import as_doubles, infer_dimensions, is_finite
from shelfwait.llm.warc import parse_records, read_warc
from shelfwait.llm.whitening import (
    WhiteningModel,
    fit_whitening,
    identity_error,
    whiten,
)
from shelfwait.storage.scratch import materialize, create_scratch_dir

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
# The id of <|endoftext|> in the word tokenizer.
END_OF_TEXT_ID = 49407
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
SHARD_BYTES = 64 << 20
WHITENED_COMPONENTS = 8
# Scale and offset used to quantize embeddings to fixed point before whitening.
FIXED_POINT_STEPS = 1024
FIXED_POINT_OFFSET = 100_000


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.8 over 5-word shingles."""
    return jaccard_join(read_table(spark, corpus_dir, "documents"))


def document_shards(
    spark: SparkSession,
    corpus_dir: str,
    max_bytes: int = SHARD_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the documents as shards to a new directory and read back their shard assignments."""
    sharded = assign_shards(read_table(spark, corpus_dir, "documents"), max_bytes)
    written = write_shards(
        sharded, output_dir or f"{create_scratch_dir(spark, 'shards')}/documents"
    )
    return written.select("doc_id", "n_bytes", *SHARD_COLUMNS)


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and fitted trees."""
    documents = read_table(spark, corpus_dir, "documents")
    rules = fit_quality_rules(documents, read_table(spark, corpus_dir, "labels"))
    return evaluate_quality(documents, rules)


def token_file_counts(
    spark: SparkSession, input_dir: str, end_id: int = END_OF_TEXT_ID
) -> DataFrame:
    """Count tokens per document in flat files of 16-bit token ids. See :func:`count_tokens`."""
    return count_tokens(spark, input_dir, end_id)


def archived_revisits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each not-modified revisit in a WARC directory with its outcome and merged headers.

    The payload is replaced by its length and digest. Unreadable records are skipped, and an empty
    directory yields no rows. See :func:`resolve_revisits` for how ties and duplicates are handled.
    """
    revisits = resolve_revisits(parse_records(read_warc(spark, input_dir)))
    header_lines = F.transform(
        "headers", lambda field: F.concat_ws(": ", field["name"], field["value"])
    )
    summary_columns = {
        "headers": F.array_join(header_lines, "\n"),
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_md5": F.md5("payload"),
    }
    return revisits.withColumns(summary_columns).drop("payload")


def document_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids, with parity and round-trip checks."""
    model_file = tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    encoded = encode_documents(read_table(spark, corpus_dir, "documents"), model_file)
    return encoded.withColumn(
        "n_tokens", F.coalesce(F.array_size("ids"), F.lit(0)).cast("long")
    )


def similar_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors that share a label and have cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(read_table(spark, corpus_dir, "embeddings"))


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` fold."""
    documents = read_table(spark, corpus_dir, "documents")
    predictions = identify_languages(documents, train_language_model(documents))
    return predictions.select(
        "doc_id", _is_language_test_fold().alias("held_out"), "lang_pred", "score"
    )


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train the language identification model on all documents outside the 20% test fold."""
    return fit_language_model(documents.filter(~_is_language_test_fold()))


def select_documents_by_language(
    documents: DataFrame, languages: Collection[str]
) -> DataFrame:
    """Filter documents to ``languages``, calibrating the score threshold on the test fold."""
    model = train_language_model(documents)
    calibration_docs = documents.filter(
        _is_language_test_fold() & F.col("lang").isin(*languages)
    )
    return filter_by_language(
        documents, model, calibrate_min_score(calibration_docs, model), languages
    )


def packed_documents(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document piece after packing into 2048-token sequences."""
    return build_packing_plan(read_table(spark, corpus_dir, "documents"), tokenizer_dir)


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``documents`` into sequences, replacing each piece's token ids with their checksum."""
    pieces = split_into_pieces(
        documents, tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score document quality with a k-NN model fitted on labels outside the ``held_out`` third."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = assign_fold("doc_id", 3) == 1
    model = fit_knn_quality_model(
        documents, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    scores = score_quality(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def whitened_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each valid vector's leading whitened coordinates, one row per 1-based ``component``.

    Each vector is first quantized to its fixed-point form x. Given ``n`` vectors with sum S,
    ``deviation`` is the exact squared norm of ``n * x - S``, or null on 64-bit overflow.
    ``explained`` is the component's explained variance ratio, and ``identity_error`` validates the
    overall result. See :func:`fit_whitening` for edge cases.
    """
    vectors = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", as_doubles("embedding")
    )
    dimensions = infer_dimensions(vectors, "embedding")
    fixed_point = F.transform(
        "embedding",
        lambda x: F.floor(x * FIXED_POINT_STEPS) + float(FIXED_POINT_OFFSET),
    )
    valid_vectors = vectors.filter(
        (F.size("embedding") == dimensions) & is_finite("embedding")
    )
    quantized = valid_vectors.withColumn("embedding", fixed_point)
    model = fit_whitening(
        quantized, components=WHITENED_COMPONENTS, dimensions=dimensions
    )
    explained_variance = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        whiten(quantized, model)
        .select("vec_id", _squared_deviation(model).alias("deviation"), "whitened")
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained_variance, "place").alias("explained"),
            F.lit(identity_error(quantized, model)).alias("identity_error"),
        )
    )


def compressed_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each valid vector's 16-byte ``code`` in hex, its ``error`` and the codebook digest.

    ``label_error`` is the total error for the vector's ``label`` and shows which labels the
    codebooks fit poorly. Null labels form their own group, and the total is null on 64-bit
    overflow. See :func:`fit_codebooks` for edge cases.
    """
    embeddings = read_table(spark, corpus_dir, "embeddings")
    codebooks = fit_codebooks(embeddings)
    encoded = encode_vectors(embeddings, codebooks)
    # Wrap the label in a struct to make the key null-safe.
    encoded = encoded.select(
        "vec_id", "code", "error", F.struct("label").alias("group")
    )
    codes = materialize(encoded, "codes").filter(F.isnotnull("code"))
    label_error = F.try_sum("error").alias("label_error")
    return add_group_aggregates(codes, "group", label_error, spread_by="vec_id").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's licenses and the count and span of its base phrase matches.

    ``base_labels`` covers only the base phrases, while ``labels`` covers all templates. Each is an
    empty string if nothing matches. See :func:`scan_licenses` for edge cases.
    """
    scanned = scan_licenses(read_table(spark, corpus_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice["template"] < len(BASE_PHRASES)
    )
    base = F.col("base")
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.aggregate(
            base["places"], F.lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("n_base"),
        F.array_min(base["first_word"]).alias("first_word"),
        F.array_max(base["last_word"]).alias("last_word"),
        F.array_join(distinct_labels(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union("labels", base["label"])), ",").alias(
            "labels"
        ),
        "score",
    )


def _squared_deviation(model: WhiteningModel) -> Column:
    # Integer sums stored as doubles are only guaranteed exact below 2**53; use null otherwise.
    totals = [int(total) if abs(total) < 2**53 else None for total in model.totals]
    deviations = F.zip_with(
        F.col("embedding").try_cast("array<long>"),
        F.array(*[F.lit(total).cast("long") for total in totals]).cast("array<long>"),
        lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(model.count)), total),
    )
    return F.aggregate(
        deviations,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )


def _is_language_test_fold() -> Column:
    return assign_fold("doc_id", 5) == 0
