"""Sequential reference implementation of copy-to-hold allocation in plain Python."""

from __future__ import annotations

from collections import defaultdict

from tests.support.compare import run_duckdb_query, run_reference_query, collect_tuples


def find_eligible_copies(source: str) -> dict[int, set[int]]:
    """Map each record ID to the available copies that can fill a hold on it."""
    items = collect_tuples(run_reference_query(source, "item_due_times"))
    available = {
        item for item, status, loans, _ in items if status == "-" and not loans
    }
    eligible = defaultdict(set, {item: {item} for item in available})
    for parent, child, link_type, _ in collect_tuples(
        run_duckdb_query(source, "FROM record_link")
    ):
        if link_type in ("bib_item", "volume_item") and child in available:
            eligible[parent].add(child)
    return eligible


def allocate_copies_sequentially(source: str) -> list[tuple]:
    """Assign each hold, in placement order, the unassigned eligible copy with the lowest ID.

    Return sorted (hold ID, record ID, pickup location, copy ID) tuples.
    """
    holds = run_reference_query(source, "unflagged_holds")
    holds = holds.sort_by([("placed_gmt", "ascending"), ("id", "ascending")])
    eligible = find_eligible_copies(source)
    assigned = set()
    allocations = []
    for hold_id, record_id, pickup in collect_tuples(
        holds.select(["id", "record_id", "pickup_location_code"])
    ):
        if candidates := eligible[record_id] - assigned:
            assigned.add(min(candidates))
            allocations.append((hold_id, record_id, pickup, min(candidates)))
    return sorted(allocations)
