"""Every job that needs only a session and a source, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfwait.models import (
    departments,
    fill_times,
    forecast,
    patrons,
    recommendations,
    waits,
    works,
)
from shelfwait.plans import (
    archive,
    branches,
    demand,
    diagnostics,
    erasure,
    estimates,
    extracts,
    follow_up,
    history,
    ingest,
    ledger,
    merging,
    networks,
    nightly,
    policies,
    purchasing,
    quality,
    queues,
    reports,
    stages,
    titles,
)
from shelfwait.streaming import activity, triage

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        nightly.nightly_holds_run,
        reports.system_wide_report,
        reports.ninety_day_report,
        reports.no_copies_report,
        reports.no_copies_department_sheets,
        reports.locations_by_branch,
        stages.eligible_holds,
        stages.target_counts,
        stages.hold_triage,
        stages.staged_sql_report,
        stages.report_stages_sql,
        stages.staff_sql_script,
        archive.archive_reports,
        ledger.title_count_ledger,
        titles.bib_shelf_details,
        titles.department_routing,
        titles.item_call_number_lists,
        titles.longest_isbn,
        titles.isbn_validation,
        ingest.snapshot_load,
        ingest.normalised_source_load,
        extracts.listed_title_extract,
        erasure.patron_data_erasure,
        quality.orphan_references,
        quality.hold_quarantine,
        history.report_history_backfill,
        history.report_spells_merge,
        history.daily_list_turnover,
        diagnostics.missed_report_reasons,
        diagnostics.holds_by_level,
        diagnostics.item_level_hold_titles,
        diagnostics.active_copy_counts,
        diagnostics.labelled_volume_counts,
        diagnostics.linked_record_counts,
        diagnostics.hold_delay_status,
        diagnostics.hold_calendar_ages,
        diagnostics.media_label_summary,
        policies.documented_active_holds,
        policies.policy_comparison,
        policies.double_counting_impact,
        policies.ratio_limit_sweep,
        follow_up.title_rollup,
        follow_up.ninety_day_problem_copies,
        follow_up.patron_wait_notices,
        purchasing.waiting_on_order,
        purchasing.surplus_orders,
        purchasing.purchase_recommendations,
        purchasing.purchase_budget_allocation,
        purchasing.substitute_editions,
        queues.hold_queue_positions,
        queues.hold_fill_estimates,
        queues.shelf_pull_list,
        branches.branch_supply_balance,
        branches.copy_transfers,
        demand.branch_demand_cube,
        demand.top_titles_per_branch,
        demand.wait_profile_by_material,
        demand.daily_pickup_trend,
        demand.patron_standing,
        demand.advance_holds_by_author,
        estimates.approx_distinct_patrons,
        estimates.approx_wait_quantiles,
        estimates.approx_longest_queues,
        networks.duplicate_title_clusters,
        merging.duplicate_title_merge,
        networks.shared_copy_groups,
        networks.near_duplicate_titles,
        networks.co_requested_titles,
        networks.title_demand_rank,
        activity.stream_pickup_hourly,
        activity.stream_request_dedup,
        activity.stream_patron_sessions,
        activity.stream_demand_surges,
        triage.stream_hold_triage,
        triage.stream_ratio_alerts,
        triage.stream_no_copy_routing,
        departments.department_suggestions,
        forecast.target_demand_forecast,
        patrons.patron_segments,
        patrons.unusual_request_patterns,
        recommendations.title_recommendations,
        waits.long_wait_risk,
        fill_times.hold_fill_time_model,
        works.catalog_work_matching,
    )
}
