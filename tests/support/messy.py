"""Generate a random snapshot of dirty data that respects only key constraints. Text is synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support.library import LibraryBuilder

# Timestamps at and around the jobs' cutoffs, and in a daylight-saving gap and overlap.
BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(timestamp) + timedelta(microseconds=offset)
    for timestamp in (
        "2024-03-01",
        "2024-03-10 02:30",
        "2024-10-02 12:00",
        "2024-11-01",
        "2024-11-01 12:00",
        "2024-11-03 01:30",
        "2024-12-02",
        "2024-12-02 12:00",
        "2025-01-01",
        "2025-01-02",
        "2025-02-01",
        "2025-02-28 23:30",
        "2025-03-01",
    )
    for offset in (-1, 0, 1)
]
TEXTS = [
    "",
    " ",
    "|aFICTION |bSmith",
    " |aEasy|BJones ",
    "|a 641.5|bC77|2x",
    "||ab",
    " x\t",
    'a "quoted", back\\slash',
    "two\nlines",
    "old\r\nbreak\r",
    "ÉTUDE |é",
    "𠀖 ｚ",
    "#1",
    "v.1",
    "v.2",
]
ISBNS = [
    "080442957x",
    "0-8044-2957-X pbk",
    "9780804429573",
    "isbn 0306406152",
    "978-0-306-40615-7",
    "9791090636071",
    "9780306406158",
    "0000000000",
    "0198526636",
    "99",
    "123",
    "pbk",
    "",
]
WORDS = [
    "amber",
    "birch",
    "cedar",
    "dune",
    "elm",
    "fern",
    "glen",
    "heath",
    "iris",
    "été",
    "𠀖",
]
MATERIALS = "aaaaagrijq8lmch57snzA"
LOCATIONS = ["multi", "MULTI", "", "1", "1paf", "2maf", "2t", "3cx", "1cj", "3r"] + [
    "anaf"
] * 15
PICKUPS = ["os", "OS", "os ", "", "an", "an", "an", "ba", "ch", "zz"]
ITEM_TYPES = [
    0,
    0,
    0,
    2,
    10,
    20,
    22,
    24,
    30,
    46,
    70,
    71,
    72,
    77,
    78,
    90,
    92,
    93,
    100,
    157,
    159,
]

# Rows per hot key: enough to be detected in a 1% sample.
HOT_KEY_ROW_COUNT = 1_500


def build_messy_library(seed: int) -> LibraryBuilder:
    """Build data with nulls in all nullable fields, duplicates, dangling IDs and a hot key per join."""
    return _MessyLibraryBuilder(seed).build()


class _MessyLibraryBuilder:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.library = LibraryBuilder()
        ids = self.random.sample(range(2**60, 2**60 + 10_000), 1_400)
        self.bibs = ids[:300]
        self.volumes = ids[300:400]
        self.items = ids[400:1_000]
        self.orders = ids[1_000:1_100]
        self.patrons = ids[1_100:1_350]
        self.anything = ids

    def build(self) -> LibraryBuilder:
        self._records()
        self._links()
        self._fields()
        self._holds()
        self._duplicates()
        for rows in self.library.tables.values():
            self.random.shuffle(rows)
        for item in self.most_of(self.items):
            self.library.add("item_location", item, self.pick(PICKUPS + LOCATIONS))
        return self.library

    def maybe(self, value: object) -> object:
        return None if self.random.random() < 0.05 else value

    def pick(self, values: object) -> object:
        return self.maybe(self.random.choice(values))

    def id_from(self, ids: list[int]) -> int:
        return self.random.choice(self.anything if self.random.random() < 0.02 else ids)

    def time(self) -> datetime | None:
        if self.random.random() < 0.15:
            return self.pick(BOUNDARY_TIMESTAMPS)
        minutes = int(self.random.expovariate(1 / 40) * 144) * 10
        return self.maybe(datetime(2025, 3, 8) - timedelta(minutes=minutes))

    def words(self, most: int) -> str | None:
        return self.maybe(
            " ".join(self.random.choices(WORDS, k=self.random.randint(0, most)))
        )

    def some(self, factory: object) -> list | None:
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.random.randint(0, 3))]
        )

    def most_of(self, ids: list[int]) -> list[int]:
        return [
            record_id
            for record_id in ids
            if record_id == ids[0] or self.random.random() < 0.97
        ]

    def _records(self) -> None:
        add, pick = self.library.add, self.pick
        id_groups = (self.bibs, self.volumes, self.items, self.orders, self.patrons)
        for record_type, ids in zip("bjiop", id_groups, strict=True):
            for record_id in self.most_of(ids):
                type_code = (
                    record_type if record_id == ids[0] else self.maybe(record_type)
                )
                add(
                    "record_metadata",
                    record_id,
                    type_code,
                    pick(range(200)),
                    self.time(),
                )
        for bib in self.most_of(self.bibs):
            title = self.words(self.random.choice([1, 1, 12]))
            properties = self.maybe(
                (pick([1999, 2024]), pick(TEXTS), title, pick(TEXTS), self.words(1))
            )
            locations = self.some(lambda: (pick(range(3)), pick(LOCATIONS)))
            add("bib_record", bib, pick(MATERIALS), self.time(), properties, locations)
        for item in self.most_of(self.items):
            status = pick("-------!bp(@)_=+ttmwT")
            is_suppressed = pick([False, False, True])
            add(
                "item_record",
                item,
                status,
                pick(ITEM_TYPES),
                is_suppressed,
                self.maybe((pick(TEXTS),)),
            )
        for order in self.most_of(self.orders):
            lines = self.some(
                lambda: (pick(["multi", "an", "an"]), pick([-1, 0, 1, 1, 2]))
            )
            add(
                "order_record",
                order,
                pick("ooooOz"),
                lines,
                pick([[], [], [], [1], [None]]),
            )
        for patron in self.most_of(self.patrons):
            patron_type = pick([0, 0, 0, 1, 3, 7, 196])
            owed = pick([*map(Decimal, ("-2", "10", "10.01"))])
            timestamps = {
                "activity_gmt": self.time(),
                "block_until_date_gmt": self.time(),
            }
            expires_at = pick(
                [datetime(2026, 1, 1), datetime(2025, 3, 1), datetime(2025, 2, 28)]
            )
            add(
                "patron_record",
                patron,
                patron_type,
                pick(PICKUPS),
                expires_at,
                owed_amt=owed,
                **timestamps,
            )
        for code in sorted(set(MATERIALS) - {"z"}):
            add(
                "material_property",
                code,
                pick(["Book", "disc", "Étude", "Tape", ""]),
                pick(TEXTS),
            )
        for code in sorted({*PICKUPS, *LOCATIONS} - {"zz", "OS"}):
            add(
                "branch_location",
                code,
                pick(range(4)),
                pick([True, False]),
                pick(["North", ""]),
            )

    def _links(self) -> None:
        add, id_from = self.library.add, self.id_from
        for link_type, parents, children, row_count in (
            ("bib_item", self.bibs, self.items, 550),
            ("bib_volume", self.bibs, self.volumes, 160),
            ("volume_item", self.volumes, self.items, 150),
            ("bib_order", self.bibs, self.orders, 130),
            ("bib_item", self.bibs[:1], self.items[:80], HOT_KEY_ROW_COUNT),
            ("bib_item", self.bibs[1:6], self.items[:1], HOT_KEY_ROW_COUNT),
        ):
            for _ in range(row_count):
                display_order = self.pick(range(3))
                add(
                    "record_link",
                    id_from(parents),
                    id_from(children),
                    link_type,
                    display_order,
                )
        for _ in range(300):
            add("checkout", id_from(self.items), self.time())

    def _fields(self) -> None:
        add, pick = self.library.add, self.pick
        for _ in range(700):
            record_id = self.id_from(self.bibs + self.volumes)
            add("varfield", record_id, pick("ccvvn"), pick(range(2)), pick(TEXTS))
        for position in range(HOT_KEY_ROW_COUNT):
            add("varfield", self.volumes[0], "v", position, pick(TEXTS))
        for _ in range(500):
            add(
                "phrase_entry",
                self.id_from(self.bibs),
                pick("iiitI"),
                pick(range(2)),
                pick(ISBNS),
            )

    def _holds(self) -> None:
        add, pick = self.library.add, self.pick
        hold_targets = self.bibs + self.volumes + self.items[:60]
        hold_ids = iter(
            self.random.sample(range(-1_000, 100_000), 4 * HOT_KEY_ROW_COUNT)
        )
        for records, patrons, row_count in (
            (hold_targets, self.patrons, HOT_KEY_ROW_COUNT),
            (self.bibs[:1], self.patrons, HOT_KEY_ROW_COUNT),
            (self.volumes[:1], self.patrons, 60),
            (hold_targets, self.patrons[:1], HOT_KEY_ROW_COUNT),
        ):
            for _ in range(row_count):
                foreign_keys = self.maybe(self.id_from(records)), self.maybe(
                    self.id_from(patrons)
                )
                delay = pick([0, 0, 0, 0, -1, 7, 30, 400])
                flags = [pick([False] * 20 + [True]) for _ in range(3)]
                add(
                    "holds",
                    next(hold_ids),
                    *foreign_keys,
                    self.time(),
                    delay,
                    pick(PICKUPS),
                    *flags,
                )

    def _duplicates(self) -> None:
        """Create duplicate titles, including the hot key, with matching material and properties."""
        bibs = self.library.tables["bib_record"]
        for index, bib in enumerate(bibs[::25]):
            properties = (1999, "Twin", f"twin {index % 4}", "Doe", "doe")
            bib.update(bcode2=bibs[0]["bcode2"], bib_property=properties)
