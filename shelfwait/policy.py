"""The library's circulation rules: code lists, thresholds and department routing."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

# Used by all jobs when no report date is specified.
DEFAULT_REPORT_DATE = date(2025, 3, 1)

# Record types.
BIB = "b"
VOLUME = "j"
ITEM = "i"
PATRON = "p"

# Link types, named <parent>_<child>.
BIB_ITEM = "bib_item"
BIB_VOLUME = "bib_volume"
VOLUME_ITEM = "volume_item"
BIB_ORDER = "bib_order"

# Status and location codes with a fixed meaning in the circulation system.
IN_CIRCULATION = "-"
IN_TRANSIT = "t"
ON_ORDER = "o"
MULTI_LOCATION = "multi"

# The three reports, highest priority first.
SYSTEM_WIDE = "system_wide"
NINETY_DAY = "ninety_day"
NO_COPIES = "no_copies"
REPORTS = (SYSTEM_WIDE, NINETY_DAY, NO_COPIES)

# Fallback department for titles that match no routing rule.
OTHER_DEPARTMENT = "other"


@dataclass(frozen=True)
class LocationRoutingRule:
    """Routes a title to ``department`` if any of its locations starts with one of ``prefixes``."""

    department: str
    prefixes: Sequence[str]


@dataclass(frozen=True)
class MaterialRoutingRule:
    """Routes a title to ``department`` if it matches every condition that is set.

    The call number must contain ``has`` and must not contain ``lacks``.
    """

    department: str
    material: str | None = None
    item_type: int | None = None
    has: str | None = None
    lacks: str | None = None


# Shelving prefixes of the central departments. The first match wins.
LOCATION_RULES = (
    LocationRoutingRule("pop", ("1p", "1f")),
    LocationRoutingRule("irf", ("2e", "2g", "2r", "2s", "2n", "3a", "3h", "3l", "3r")),
    LocationRoutingRule("tee", ("2t", "2k")),
    LocationRoutingRule("clc", ("1c", "1l")),
    LocationRoutingRule("gen", ("3c", "3g", "3e")),
    LocationRoutingRule("mag", ("2m",)),
)

# Material codes and item types assigned to each department. The first match wins.
MATERIAL_RULES = (
    MaterialRoutingRule("out", "l", 20),
    MaterialRoutingRule("out", "q", 93),
    MaterialRoutingRule("pop", "a", 0, has="fiction"),
    MaterialRoutingRule("pop", "5"),
    MaterialRoutingRule("pop", "7"),
    MaterialRoutingRule("pop", "h"),
    MaterialRoutingRule("pop", "i", 70),
    MaterialRoutingRule("pop", "g", 100),
    MaterialRoutingRule("pop", "g", 101),
    MaterialRoutingRule("pop", "j", 77),
    MaterialRoutingRule("pop", "q", 90),
    MaterialRoutingRule("pop", "m", lacks="easy"),
    MaterialRoutingRule("irf", item_type=0, lacks="fiction"),
    MaterialRoutingRule("irf", "s", 30),
    MaterialRoutingRule("irf", "c", 157),
    MaterialRoutingRule("irf", "a", 10),
    MaterialRoutingRule("tee", "i", 72),
    MaterialRoutingRule("tee", "l", 24),
    MaterialRoutingRule("tee", "s", 32),
    MaterialRoutingRule("tee", "q", 92),
    MaterialRoutingRule("clc", item_type=2),
    MaterialRoutingRule("clc", "i", 71),
    MaterialRoutingRule("clc", "l", 22),
    MaterialRoutingRule("clc", "s", 31),
    MaterialRoutingRule("clc", "j", 78),
    MaterialRoutingRule("clc", "c", 159),
    MaterialRoutingRule("clc", "q", 91),
    MaterialRoutingRule("clc", "m", has="easy"),
    MaterialRoutingRule("gen", "a", 46),
)


@dataclass(frozen=True)
class Policy:
    """Business rules for assigning a held title to a report and a department.

    The defaults are the rules used in production. Create variants with
    :func:`dataclasses.replace`.
    """

    # Patron types whose holds count as demand.
    active_patron_types: tuple[int, ...] = (
        0,
        1,
        2,
        3,
        5,
        6,
        10,
        11,
        12,
        15,
        22,
        30,
        31,
        32,
        40,
        41,
        196,
    )
    # Patron types whose holds count even while they are frozen.
    frozen_exempt_patron_types: tuple[int, ...] = ()
    # Whether a hold counts as demand before its requested delay has elapsed.
    count_delayed_holds: bool = True
    # Minimum calendar age, in rounded days, for a hold to count as aged.
    aged_after_days: int = 90
    # Pickup code of patrons served by the outreach team.
    outreach_pickup: str = "os"

    # Item statuses, besides "in transit", under which a copy can fill a hold.
    usable_statuses: tuple[str, ...] = (
        "-",
        "!",
        "b",
        "p",
        "(",
        "@",
        ")",
        "_",
        "=",
        "+",
    )
    # Whether copies hidden from the public count as supply.
    count_suppressed_copies: bool = True
    # Calendar age at which an overdue or in-transit copy no longer counts as supply.
    stale_after_days: int = 60

    # Materials excluded from all reports: magazines and newspapers.
    excluded_materials: tuple[str, ...] = ("s", "n")
    # Maximum acceptable holds per copy, by material code and hold level.
    default_ratio_limit: int = 3
    bib_ratio_limits: Mapping[str, int] = field(
        default_factory=lambda: {"g": 9, "i": 6, "j": 6, "q": 6, "8": 6}
    )
    volume_ratio_limits: Mapping[str, int] = field(
        default_factory=lambda: {"g": 9, "i": 6, "j": 6, "q": 6}
    )

    location_rules: tuple[LocationRoutingRule, ...] = LOCATION_RULES
    material_rules: tuple[MaterialRoutingRule, ...] = MATERIAL_RULES

    def __post_init__(self) -> None:
        limits = (
            self.default_ratio_limit,
            *self.bib_ratio_limits.values(),
            *self.volume_ratio_limits.values(),
        )
        if not all(isinstance(limit, int) and limit >= 1 for limit in limits):
            raise ValueError("ratio limits must be whole numbers of at least 1")

    @property
    def departments(self) -> tuple[str, ...]:
        """All departments that a title can be routed to."""
        rule_departments = (
            rule.department for rule in (*self.material_rules, *self.location_rules)
        )
        return tuple(dict.fromkeys((OTHER_DEPARTMENT, *rule_departments)))


RUNNING_POLICY = Policy()

# The policy as documented for staff, overriding the fields that differ from production.
DOCUMENTED_POLICY = replace(
    RUNNING_POLICY,
    active_patron_types=(0, 1, 2, 5, 6, 10, 11, 12, 15, 22, 30, 31, 32, 40, 41, 196),
    frozen_exempt_patron_types=(196,),
    count_delayed_holds=False,
    count_suppressed_copies=False,
    bib_ratio_limits=RUNNING_POLICY.volume_ratio_limits,
)

NAMED_POLICIES = {"running": RUNNING_POLICY, "documented": DOCUMENTED_POLICY}


def load_policy(name_or_path: str) -> Policy:
    """Load a named policy, or apply overrides from a TOML file to ``RUNNING_POLICY``.

    Routing rules are arrays of tables, such as ``[[material_rules]]``, and replace the
    corresponding default list entirely.
    """
    if name_or_path in NAMED_POLICIES:
        return NAMED_POLICIES[name_or_path]
    with open(name_or_path, "rb") as file:
        overrides = tomllib.load(file)
    for name, rule_cls in (
        ("location_rules", LocationRoutingRule),
        ("material_rules", MaterialRoutingRule),
    ):
        if name in overrides:
            overrides[name] = [rule_cls(**fields) for fields in overrides[name]]
    tuple_overrides = {
        name: tuple(value)
        for name, value in overrides.items()
        if isinstance(value, list)
    }
    return replace(RUNNING_POLICY, **(overrides | tuple_overrides))
