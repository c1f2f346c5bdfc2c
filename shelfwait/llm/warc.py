"""Read WARC records (ISO 28500) from files and parse them with Spark SQL expressions."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.distributed.tasks import Batches
from shelfwait.functions.evaluation import with_pushdown_barrier
from shelfwait.llm.batches import map_text_batches
from shelfwait.llm.files import read_fragments, iter_file_splits

LINE_FEED = b"\n"
CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
BATCH_BYTES = 8 << 20

# Record boundaries can only be found by reading from the start of a file. Spark does not split
# files that have a codec, so uncompressed files are assigned the passthrough codec. Hadoop's shaded
# client uses a different key for the same setting.
UNSPLITTABLE_READ_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".warc",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".warc",
}

# (pattern, replacement) pairs for the three HTTP date formats (RFC 9110, section 5.6.7).
HTTP_DATE_FORMATS = (
    (r"^\w+, 0?(\d+) (\w{3}) (\d{4}) ([\d:]{8}) GMT$", "$1 $2 $3 $4"),
    (r"^\w+, 0?(\d+)-(\w{3})-([7-9]\d) ([\d:]{8}) GMT$", "$1 $2 19$3 $4"),
    (r"^\w+, 0?(\d+)-(\w{3})-([0-6]\d) ([\d:]{8}) GMT$", "$1 $2 20$3 $4"),
    (r"^\w+ (\w{3}) +0?(\d+) ([\d:]{8}) (\d{4})$", "$2 $1 $4 $3"),
)

# Tracking parameters and default ports, both removed from canonical URLs.
TRACKING_PARAMETER = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"
DEFAULT_PORT = r"^(http://.*):80$|^(https://.*):443$"
URL_PARTS = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)\??([^#]*)"
# Percent-encoded letters, digits and "-._~", which are equivalent to their decoded form.
UNRESERVED_ESCAPE = r"(?i)^(3[0-9]|[46][1-9A-F]|[57][0-9A]|2D|2E|5F|7E)"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Stream every file in a directory or glob into one binary ``record`` per row.

    File names must end in ``.warc`` or ``.gz``. A file truncated mid-record yields the partial
    record, and empty files or an empty directory produce no rows.
    """
    lines = read_fragments(spark, path, LINE_FEED, UNSPLITTABLE_READ_OPTIONS).select(
        "split_id", "split", "fragment"
    )
    return map_text_batches(lines, _read_files, "record binary")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record``. Missing or malformed fields become null; no row is dropped.

    Returns ``record_id``, ``warc_type``, ``url``, ``date``, ``profile``, ``payload_digest`` and
    ``truncated``, plus the HTTP message's ``status``, ``http_head`` and raw ``payload``. Lines may
    end in a bare line feed. An HTTP message with an unterminated header block is marked truncated.
    """
    block = F.col("block")
    content_length = F.col("declared")
    headers_unterminated = F.col("status").isNotNull() & (
        _body_offset("raw_http_head") > F.octet_length(block) + 1
    )
    status = F.regexp_extract("raw_http_head", r"^HTTP/\S+ +(\d{3})", 1).try_cast("int")
    # Without the barriers, pushed-down filters would reparse the record for every field they use.
    return (
        records.select(
            "record",
            with_pushdown_barrier(_extract_header_block("record")).alias("raw_head"),
        )
        .withColumn("head", with_pushdown_barrier(_unfold_headers("raw_head")))
        .withColumn(
            "declared",
            with_pushdown_barrier(get_header("head", "Content-Length").try_cast("int")),
        )
        .withColumn(
            "block",
            with_pushdown_barrier(
                F.substr("record", _body_offset("raw_head"), content_length)
            ),
        )
        .withColumn(
            "raw_http_head", with_pushdown_barrier(_extract_header_block("block"))
        )
        .withColumn("http_head", _unfold_headers("raw_http_head"))
        .withColumn("status", with_pushdown_barrier(status))
        .select(
            get_header("head", "WARC-Record-ID").alias("record_id"),
            F.lower(get_header("head", "WARC-Type")).alias("warc_type"),
            F.btrim(get_header("head", "WARC-Target-URI"), F.lit("<>")).alias("url"),
            get_header("head", "WARC-Date").try_cast("timestamp").alias("date"),
            get_header("head", "WARC-Profile").alias("profile"),
            get_header("head", "WARC-Payload-Digest").alias("payload_digest"),
            (
                get_header("head", "WARC-Truncated").isNotNull()
                | F.coalesce(F.octet_length(block) < content_length, F.lit(True))
                | headers_unterminated
            ).alias("truncated"),
            "status",
            "http_head",
            F.substr(block, _body_offset("raw_http_head")).alias("payload"),
        )
    )


def get_header(headers: Column | str, name: str) -> Column:
    """Return a header's first value by case-insensitive name, or null if absent or empty."""
    values = F.regexp_extract_all(
        headers, F.lit(rf"\n(?i:{name}):[ \t]*([^\r\n]*[^\s])"), 1
    )
    return F.get(values, 0)


def normalize_http_date(value: Column) -> Column:
    """Convert valid HTTP dates to a single format, leaving any other text unchanged."""
    for pattern, replacement in HTTP_DATE_FORMATS:
        value = F.regexp_replace(value, pattern, replacement)
    return value


def parse_header_fields(headers: Column | str) -> Column:
    """Parse fields after the start line into ``name`` and ``value``, keeping order and duplicates."""
    lines = F.regexp_extract_all(headers, F.lit(r"\n([^\s:]+:[^\r\n]*)"), 1)

    def parse_field(line: Column) -> Column:
        value = F.substr(line, F.instr(line, ":") + 1)
        name = F.lower(F.substring_index(line, ":", 1))
        return F.struct(name.alias("name"), F.btrim(value, F.lit(" \t")).alias("value"))

    return F.transform(F.coalesce(lines, F.array()), parse_field)


def canonicalize_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it is null or blank.

    Lowercases the scheme and host, decodes unreserved characters, and removes default ports,
    fragments, dot segments and tracking parameters. Remaining parameters are sorted by name.
    Anything that could identify a different resource is preserved: the scheme, ``www.``, a trailing
    slash, the case of the path and the order of a repeated parameter's values.
    """
    origin, path, query = (
        F.regexp_extract(F.trim(url), URL_PARTS, group) for group in (1, 2, 3)
    )
    origin = F.regexp_replace(F.lower(origin), DEFAULT_PORT, "$1$2")
    params = F.filter(
        F.split(_normalize_percent_encoding(query), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    sortable_params = F.transform(
        params,
        lambda param, index: F.struct(
            F.substring_index(param, "=", 1), index, param.alias("whole")
        ),
    )
    query = F.array_join(F.sort_array(sortable_params)["whole"], "&")
    canonical_url = F.concat(
        origin,
        _remove_dot_segments(_normalize_percent_encoding(path)),
        F.lit("?"),
        query,
    )
    return F.when(F.trim(url) != "", F.regexp_replace(canonical_url, r"\?$", ""))


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column, index: Column) -> Column:
        hex_digits = F.substring(part, 1, 2)
        rest = F.substr(part, F.lit(3))
        return (
            F.when(index == 0, part)
            .when(
                part.rlike(UNRESERVED_ESCAPE),
                F.concat(F.unhex(hex_digits).cast("string"), rest),
            )
            .otherwise(F.concat(F.lit("%"), F.upper(hex_digits), rest))
        )

    return F.array_join(F.transform(F.split(text, "%"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    normalized_path = F.regexp_replace(path, r"(/\.\.?)$", "$1/")
    segments = F.split(F.regexp_replace(normalized_path, "^/", ""), "/")
    resolved_segments = F.aggregate(
        segments, F.array().cast("array<string>"), resolve_segment
    )
    return F.concat(F.lit("/"), F.array_join(resolved_segments, "/"))


def _extract_header_block(message_col: str) -> Column:
    """Return the message through its first blank line (CRLF or LF), minus the last two bytes.

    The search is byte-based, so binary payloads are safe.
    """
    before_blank_crlf = F.substring_index(
        F.col(message_col).cast("string"), "\n\r\n", 1
    )
    return F.substring_index(F.concat(before_blank_crlf, F.lit("\n")), "\n\n", 1)


def _body_offset(header_col: str) -> Column:
    return F.octet_length(header_col) + 3


def _unfold_headers(header_col: str) -> Column:
    return F.regexp_replace(
        F.rtrim(F.make_valid_utf8(header_col), F.lit("\r\n")), r"\r?\n[ \t]+", " "
    )


class _BlockStream(io.RawIOBase):
    """A readable stream over a file's blocks that restores the line feeds between them."""

    def __init__(self, blocks: Iterator[bytes]) -> None:
        self._current = io.BytesIO(next(blocks))
        self._blocks = blocks

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if size := self._current.readinto(buffer):
            return size
        block = next(self._blocks, None)
        self._current = io.BytesIO(b"" if block is None else LINE_FEED + block)
        return self._current.readinto(buffer)


def _read_files(batches: Batches) -> Batches:
    records, buffered_bytes = [], 0
    for split_info, blocks in iter_file_splits(batches, LINE_FEED):
        if split_info["split"]:
            raise ValueError(
                "a WARC file has been split; its name must end in .warc or .gz"
            )
        for record in _split_records(io.BufferedReader(_BlockStream(blocks))):
            records.append(record)
            buffered_bytes += len(record)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.record_batch({"record": records})
                records, buffered_bytes = [], 0
    if records:
        yield pa.record_batch({"record": records})


def _split_records(stream: io.BufferedReader) -> Iterator[bytes]:
    """Split records by Content-Length, so WARC text in a payload is not mistaken for a record."""
    for line in stream:
        if line.startswith(b"WARC/"):
            headers = line
            while line.strip():
                line = stream.readline()
                headers += line
            length_match = CONTENT_LENGTH.search(headers)
            yield headers + stream.read(int(length_match[1]) if length_match else 0)
