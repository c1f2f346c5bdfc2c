"""Builder for handwritten test snapshots. All titles, patrons and numbers are synthetic."""

from __future__ import annotations

from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfwait.sources.catalog import get_table_filename
from shelfwait.sources.export import EXPORT_SCHEMA, EXPORT_TABLE
from shelfwait.sources.schemas import DECLARED_SCHEMAS

SCHEMAS = DECLARED_SCHEMAS | {EXPORT_TABLE: EXPORT_SCHEMA}

RECENT_TIMESTAMP = datetime(2025, 2, 20)
OLD_TIMESTAMP = datetime(2024, 10, 1)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write source table rows to a single Parquet file; missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


class LibraryBuilder:
    """Accumulates source table rows, with helpers that add records with default values."""

    def __init__(self) -> None:
        self.tables: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        self._ids = count(1)

    def write(self, output_dir: Path) -> str:
        for name, rows in self.tables.items():
            write_rows(output_dir / get_table_filename(name), name, rows)
        return str(output_dir)

    def add(self, table: str, *values: object, **columns: object) -> None:
        """Add a row from positional values in schema order, named columns, or both."""
        self.tables[table].append(
            dict(zip(SCHEMAS[table].names, values, strict=False)) | columns
        )

    def export(self, relation: str, *values: object) -> None:
        """Add a row for ``relation`` to the raw export; omitted fields are null."""
        fields = dict(
            zip(SCHEMAS[EXPORT_TABLE][relation].dataType.names, values, strict=False)
        )
        self.add(EXPORT_TABLE, next(self._ids), **{relation: fields})

    def record(
        self, record_type: str, updated: datetime | None = RECENT_TIMESTAMP
    ) -> int:
        record_id = next(self._ids)
        self.add("record_metadata", record_id, record_type, record_id, updated)
        return record_id

    def bib(
        self,
        material: str | None = "a",
        title: str = "a title",
        author: str | None = "an author",
        locations: tuple[str, ...] = (),
        **columns: object,
    ) -> int:
        bib = self.record("b")
        properties = {
            "best_title": title,
            "best_title_norm": title.lower(),
            "best_author_norm": author,
        }
        location_rows = [
            {"display_order": n, "location_code": code}
            for n, code in enumerate(locations)
        ]
        self.add(
            "bib_record",
            bib,
            material,
            datetime(2020, 1, 1, 3),
            properties,
            location_rows,
            **columns,
        )
        return bib

    def volume(self, bib: int | None, *statements: str) -> int:
        volume = self.record("j")
        if bib is not None:
            self.add("record_link", bib, volume, "bib_volume")
        for position, statement in enumerate(statements):
            self.add("varfield", volume, "v", position, statement)
        return volume

    def copy(
        self,
        bib: int,
        volume: int | None = None,
        status: str = "-",
        due: tuple[datetime | None, ...] = (),
        updated: datetime | None = RECENT_TIMESTAMP,
        **columns: object,
    ) -> int:
        item = self.record("i", updated)
        self.add("item_record", item, status, None, False, **columns)
        self.add("record_link", bib, item, "bib_item", item)
        if volume is not None:
            self.add("record_link", volume, item, "volume_item")
        for due_at in due:
            self.add("checkout", item, due_at)
        return item

    def order(
        self, bib: int, status: str = "o", received: bool = False, **copies: int
    ) -> int:
        order = self.record("o")
        lines = [
            {"location_code": code, "copies": quantity}
            for code, quantity in copies.items()
        ]
        self.add("order_record", order, status, lines, [order] if received else [])
        self.add("record_link", bib, order, "bib_order")
        return order

    def patron(self, patron_type: int | None = 0) -> int:
        patron = self.record("p")
        self.add("patron_record", patron, patron_type)
        return patron

    def holds(
        self,
        record: int | None,
        number: int = 1,
        placed: datetime | None = RECENT_TIMESTAMP,
        patron_type: int | None = 0,
        **columns: object,
    ) -> None:
        """Add ``number`` holds, each by a new patron unless ``patron_record_id`` is given."""
        for _ in range(number):
            patron = None if "patron_record_id" in columns else self.patron(patron_type)
            defaults = (
                next(self._ids),
                record,
                patron,
                placed,
                0,
                "an",
                False,
                False,
                False,
            )
            self.add("holds", *defaults, **columns)

    def title(
        self,
        holds: int,
        copies: int,
        placed: datetime = RECENT_TIMESTAMP,
        **bib_kwargs: object,
    ) -> int:
        """Add a title with the given numbers of default holds and copies; return its bib ID."""
        bib = self.bib(**bib_kwargs)
        self.holds(bib, holds, placed)
        for _ in range(copies):
            self.copy(bib)
        return bib
