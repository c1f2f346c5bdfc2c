"""Title attributes for reports: keys, text fields, call numbers, locations, ISBN and department.

Every repeating field is reduced to one row per record before it is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwait.distributed.skew import join_children
from shelfwait.functions import isbn, text
from shelfwait.functions.evaluation import with_pushdown_barrier
from shelfwait.functions.routing import route_by_location, route_by_material
from shelfwait.functions.sorting import first_by, nulls_last
from shelfwait.operators.joins import join_child
from shelfwait.operators.supply import get_weighted_links
from shelfwait.policy import BIB_ITEM, OTHER_DEPARTMENT, VOLUME, Policy
from shelfwait.sources.catalog import Catalog

# Tags of the repeating fields and index entries that the reports use.
CALL_NUMBER_FIELD = "c"
VOLUME_FIELD = "v"
ISBN_TAG = "i"


def bibs(catalog: Catalog) -> DataFrame:
    """Return every title keyed by ``bib_record_id``, with ``bib_property`` also flattened."""
    titles = catalog["bib_record"].withColumnRenamed("record_id", "bib_record_id")
    return titles.select("*", "bib_property.*")


def work_key() -> Column:
    """Build a key for a work's editions from normalised title and author; null if either is blank."""
    title = F.col("best_title_norm")
    author = F.col("best_author_norm")
    return F.when(
        (title != "") & (author != ""), F.concat_ws(":", F.length(title), title, author)
    )


def get_best_titles(catalog: Catalog) -> DataFrame:
    """Return ``best_title`` per ``bib_record_id``."""
    return bibs(catalog).select("bib_record_id", "best_title")


def record_display_key() -> Column:
    """Build the staff-facing key from a row's record type and number."""
    return text.record_key(F.col("record_type_code"), F.col("record_num"))


def get_bib_numbers(catalog: Catalog) -> DataFrame:
    """Return ``bib_num`` per ``bib_record_id`` for any record a link or hold may treat as a bib."""
    return catalog["record_metadata"].select(
        F.col("id").alias("bib_record_id"), record_display_key().alias("bib_num")
    )


def get_printable_titles(catalog: Catalog) -> DataFrame:
    """Return the titles that a report can show, with ``bib_num`` and ``cat_date``.

    Titles missing metadata or properties are excluded.
    """
    return (
        bibs(catalog)
        .filter(F.isnotnull("bib_property"))
        .withColumn("cat_date", F.col("cataloging_date_gmt").cast("date"))
        .join(get_bib_numbers(catalog), "bib_record_id")
    )


def get_bib_call_numbers(catalog: Catalog) -> DataFrame:
    """Return each title's first call number as ``bib_call_number``, without subfield markers."""
    return _get_first_field(catalog, CALL_NUMBER_FIELD).select(
        F.col("record_id").alias("bib_record_id"),
        text.strip_subfields(F.col("field_content")).alias("bib_call_number"),
    )


def get_first_volume_statements(catalog: Catalog) -> DataFrame:
    """Return the first ``volume_statement`` per record.

    The join key (``record_id``, ``record_type_code``) matches volumes only.
    """
    return _get_first_field(catalog, VOLUME_FIELD).select(
        "record_id",
        F.lit(VOLUME).alias("record_type_code"),
        F.col("field_content").alias("volume_statement"),
    )


def attach_volume_statements(targets: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``vol``, with one row per volume statement. Other targets keep one row with a null."""
    statements = _fields(catalog, VOLUME_FIELD).select(
        "record_id",
        F.lit(VOLUME).alias("record_type_code"),
        "occ_num",
        F.col("field_content").alias("vol"),
    )
    return join_children(targets, statements, ["record_id", "record_type_code"]).drop(
        "occ_num"
    )


def get_first_item_details(catalog: Catalog) -> DataFrame:
    """Return ``first_item_itype`` and ``item_call_number`` from each title's first copy.

    Item status is ignored. The call number comes from the first copy that has properties, which
    may be a later copy.
    """
    items = catalog["item_record"].select(
        F.col("record_id").alias("child_record_id"),
        "itype_code_num",
        "item_property.call_number_norm",
        F.isnotnull("item_property").alias("described"),
    )
    sort_keys = (*nulls_last("display_order"), "child_record_id")
    item_type = first_by("itype_code_num", *sort_keys)
    call_number = first_by("call_number_norm", *sort_keys, where=F.col("described"))
    return (
        join_child(get_weighted_links(catalog, BIB_ITEM), items, catalog)
        .groupBy(F.col("parent_record_id").alias("bib_record_id"))
        .agg(item_type.alias("first_item_itype"), call_number.alias("item_call_number"))
    )


def get_isbn_candidates(catalog: Catalog) -> DataFrame:
    """Extract the digits of the first ISBN entry per ``record_id``, using two tie-breakers.

    ``first_isbn``, shown in reports, prefers the lexicographically greater value and
    ``longest_isbn`` the longer one. In both, an entry without digits wins a tie and yields null.
    """
    entries = _get_isbn_entries(catalog).withColumn(
        "run", text.first_digit_run(F.col("index_entry"))
    )
    sort_keys = (
        F.isnotnull("occurrence"),
        -F.col("occurrence").cast("long"),
        F.isnull("run"),
    )
    return entries.groupBy("record_id").agg(
        F.max(F.struct(*sort_keys, "run"))["run"].alias("first_isbn"),
        F.max(F.struct(*sort_keys, F.length("run"), "run"))["run"].alias(
            "longest_isbn"
        ),
    )


def validate_isbns(catalog: Catalog) -> DataFrame:
    """Validate each record's distinct ISBN entries, adding ``verdict`` and, if valid, ``isbn13``."""
    entries = (
        _get_isbn_entries(catalog)
        .select("record_id", "index_entry")
        .dropna()
        .distinct()
    )
    isbn_chars = F.col("characters")
    return (
        entries.withColumn("characters", isbn.extract_isbn(F.col("index_entry")))
        .withColumn("verdict", isbn.classify_isbn(isbn_chars))
        .withColumn(
            "isbn13", F.when(F.col("verdict") == isbn.VALID, isbn.to_isbn13(isbn_chars))
        )
        .drop("characters")
    )


def get_valid_title_isbns(catalog: Catalog) -> DataFrame:
    """Return the valid, non-placeholder ``isbn13`` values of each catalogue ``bib_record_id``."""
    return (
        validate_isbns(catalog)
        .withColumn("isbn13", with_pushdown_barrier(F.col("isbn13")))
        .filter(F.col("isbn13") != isbn.PLACEHOLDER_ISBN)
        .join(catalog["bib_record"], "record_id", "left_semi")
        .select(F.col("record_id").alias("bib_record_id"), "isbn13")
    )


def attach_isbn(titles: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the ``isbn`` shown in reports."""
    display_isbns = get_isbn_candidates(catalog).select(
        F.col("record_id").alias("bib_record_id"), F.col("first_isbn").alias("isbn")
    )
    return titles.join(display_isbns, "bib_record_id", "left")


def attach_call_number_and_first_item(titles: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the columns of :func:`get_bib_call_numbers` and :func:`get_first_item_details`."""
    with_call_numbers = titles.join(
        get_bib_call_numbers(catalog), "bib_record_id", "left"
    )
    return with_call_numbers.join(
        get_first_item_details(catalog), "bib_record_id", "left"
    )


def attach_shelving_details(titles: DataFrame) -> DataFrame:
    """Add ``call_number`` and location lists after :func:`attach_call_number_and_first_item`.

    ``bib_locations`` and ``abbv_bib_locations`` are display strings; ``location_prefixes`` is the
    latter as an array. These are computed per row, so reports apply this last, after filtering.
    """
    call_number = text.resolve_call_number(
        F.col("item_call_number"), F.col("bib_call_number")
    )
    return (
        titles.withColumn("call_number", call_number)
        .withColumn("location_codes", text.shelving_codes(F.col("locations")))
        .withColumn(
            "location_prefixes", F.transform("location_codes", text.location_prefix)
        )
        .withColumn("bib_locations", text.join_with_commas(F.col("location_codes")))
        .withColumn(
            "abbv_bib_locations", text.join_with_commas(F.col("location_prefixes"))
        )
    )


def attach_department(titles: DataFrame, policy: Policy) -> DataFrame:
    """Add ``sort_to_sheet`` and ``routed_by`` to titles that have shelving details.

    Titles are routed by shelving location, falling back to material type.
    """
    material_cols = map(F.col, ("bcode2", "first_item_itype", "call_number"))
    candidate_routes = {
        "by_location": with_pushdown_barrier(
            route_by_location(F.col("location_prefixes"), policy)
        ),
        "by_material": with_pushdown_barrier(route_by_material(*material_cols, policy)),
    }
    routing_cols = {
        "sort_to_sheet": F.coalesce(*candidate_routes, F.lit(OTHER_DEPARTMENT)),
        "routed_by": F.when(F.isnotnull("by_location"), "location")
        .when(F.isnotnull("by_material"), "material")
        .otherwise("default"),
    }
    return (
        titles.withColumns(candidate_routes)
        .withColumns(routing_cols)
        .drop(*candidate_routes)
    )


def route_titles_to_departments(catalog: Catalog, policy: Policy) -> DataFrame:
    """Return every title with its shelving details and department."""
    return attach_department(
        attach_shelving_details(
            attach_call_number_and_first_item(bibs(catalog), catalog)
        ),
        policy,
    )


def _fields(catalog: Catalog, field_type: str) -> DataFrame:
    return catalog["varfield"].filter(F.col("varfield_type_code") == field_type)


def _get_first_field(catalog: Catalog, field_type: str) -> DataFrame:
    first_content = first_by("field_content", *nulls_last("occ_num", "field_content"))
    return (
        _fields(catalog, field_type)
        .groupBy("record_id")
        .agg(first_content.alias("field_content"))
    )


def _get_isbn_entries(catalog: Catalog) -> DataFrame:
    return catalog["phrase_entry"].filter(F.col("index_tag") == ISBN_TAG)
