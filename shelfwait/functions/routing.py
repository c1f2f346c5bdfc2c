"""Rule-based routing of titles to the responsible department."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwait.functions.text import call_number_contains
from shelfwait.policy import LocationRoutingRule, MaterialRoutingRule, Policy


def route_by_location(prefixes: Column, policy: Policy) -> Column:
    """Return the department of the first rule that matches any element of ``prefixes``."""

    def matches_rule(rule: LocationRoutingRule) -> Column:
        return F.arrays_overlap(prefixes, F.lit(list(rule.prefixes)))

    return _first_match(
        [(matches_rule(rule), rule.department) for rule in policy.location_rules]
    )


def route_by_material(
    material: Column, item_type: Column, call_number: Column, policy: Policy
) -> Column:
    """Return the department of the first matching rule. A null value satisfies no condition."""

    def matches_rule(rule: MaterialRoutingRule) -> Column:
        conditions = []
        if rule.material is not None:
            conditions.append(material == rule.material)
        if rule.item_type is not None:
            conditions.append(item_type == rule.item_type)
        if rule.has is not None:
            conditions.append(call_number_contains(call_number, rule.has))
        if rule.lacks is not None:
            conditions.append(~call_number_contains(call_number, rule.lacks))
        return reduce(operator.and_, conditions or [F.lit(True)])

    return _first_match(
        [(matches_rule(rule), rule.department) for rule in policy.material_rules]
    )


def _first_match(cases: list[tuple[Column, str]]) -> Column:
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for condition, department in cases:
        case_expr = case_expr.when(condition, department)
    return case_expr
