"""Registry of all jobs. Each takes a SparkSession and the source table directory, and returns a DataFrame."""

from starloom.plans.loads.entry_points import (
    load_dim_child,
    load_dim_date,
    load_dim_employment_status,
    load_dim_enrollment_status,
    load_dim_franchise_employee,
    load_dim_incident_type,
    load_dim_person,
    load_dim_program,
    load_dim_school,
    load_dim_school_market,
    load_dim_site_visit_type,
    load_employment_fact,
    load_enrollment_fact,
    load_enrollment_fact_current,
    load_incident_fact,
    load_site_visit_fact,
    warehouse_full_load,
    warehouse_next_day_load,
)
from starloom.plans.loads.milestones import load_child_milestone_fact
from starloom.plans.maintenance.erasure import erase_departed_persons
from starloom.plans.maintenance.event_keys import assign_event_keys
from starloom.plans.maintenance.failure_drill import warehouse_failure_audit
from starloom.plans.maintenance.late_extracts import late_extract_repair
from starloom.plans.maintenance.person_history import (
    batch_history,
    dimension_batch_rollback,
    person_change_feed,
    person_history_corrected,
)
from starloom.plans.maintenance.restart_drill import warehouse_restart
from starloom.plans.maintenance.snapshots import (
    employment_month_backfill,
    enrollment_late_event_refresh,
)
from starloom.plans.maintenance.visit_tables import site_visit_upsert, strict_load_audit
from starloom.plans.models.incident_types import classify_incident_type
from starloom.plans.models.peer_groups import school_peer_groups
from starloom.plans.models.registrations import forecast_registrations
from starloom.plans.models.visit_failures import predict_visit_failure
from starloom.plans.models.withdrawals import predict_child_withdrawal
from starloom.plans.quality.duplicates import duplicate_person_clusters
from starloom.plans.quality.load_checks import (
    dimension_churn_report,
    quarantine_summary,
    warehouse_integrity_report,
)
from starloom.plans.quality.log_checks import (
    employment_sequence_anomalies,
    event_lateness_profile,
)
from starloom.plans.quality.source_checks import (
    approx_heavy_keys,
    column_constraint_report,
    fact_grain_violations,
    label_spelling_variants,
    orphan_reference_report,
    school_number_crosswalk,
)
from starloom.plans.quality.warehouse_checks import (
    dimension_history_check,
    incident_load_reconciliation,
    version_fanout_report,
)
from starloom.plans.reports.enrollment import (
    approx_active_children,
    approx_status_duration_quantiles,
    enrollment_cohort_retention,
    registration_conversion,
    weekly_enrollment_activity,
)
from starloom.plans.reports.incidents import (
    incident_fact_point_in_time,
    incident_rate_per_child_day,
    incident_rollup,
    incident_spike_weeks,
    top_incident_types,
)
from starloom.plans.reports.occupancy import (
    child_staff_ratio,
    daily_enrollment_census,
    enrolled_business_days,
    monthly_capacity_utilization,
    over_capacity_periods,
    school_attribution_drift,
)
from starloom.plans.reports.programs import (
    program_age_profile,
    program_flow_matrix,
    program_graduation_odds,
)
from starloom.plans.reports.schools import (
    current_roster,
    school_scorecard,
    school_transfer_networks,
)
from starloom.plans.reports.staffing import staff_tenure_survival, staff_turnover
from starloom.plans.reports.visits import (
    failed_visit_followup,
    incidents_around_visits,
    site_visit_pass_rates,
)
from starloom.plans.timelines.capacity import (
    capacity_daily_snapshot,
    latest_school_capacity,
)
from starloom.plans.timelines.children import (
    enrollment_event_timeline,
    enrollment_spells,
    enrollment_status_intervals,
    event_preview,
    event_school_as_of,
    first_program_transitions,
)
from starloom.plans.timelines.employees import (
    employment_days_exclusive,
    employment_status_intervals,
)
from starloom.streaming.capacity import stream_capacity_windows
from starloom.streaming.enrollment import (
    stream_child_status,
    stream_event_landing,
    stream_status_lookup,
)
from starloom.streaming.incidents import (
    stream_failed_visit_incidents,
    stream_incident_bursts,
    stream_incident_fact,
)
from starloom.streaming.people import stream_employment_intervals, stream_person_history

__all__ = [
    "approx_active_children",
    "approx_heavy_keys",
    "approx_status_duration_quantiles",
    "assign_event_keys",
    "batch_history",
    "capacity_daily_snapshot",
    "child_staff_ratio",
    "classify_incident_type",
    "column_constraint_report",
    "current_roster",
    "daily_enrollment_census",
    "dimension_batch_rollback",
    "dimension_churn_report",
    "dimension_history_check",
    "duplicate_person_clusters",
    "employment_days_exclusive",
    "employment_month_backfill",
    "employment_sequence_anomalies",
    "employment_status_intervals",
    "enrolled_business_days",
    "enrollment_cohort_retention",
    "enrollment_event_timeline",
    "enrollment_late_event_refresh",
    "enrollment_spells",
    "enrollment_status_intervals",
    "erase_departed_persons",
    "event_lateness_profile",
    "event_preview",
    "event_school_as_of",
    "fact_grain_violations",
    "failed_visit_followup",
    "first_program_transitions",
    "forecast_registrations",
    "incident_fact_point_in_time",
    "incident_load_reconciliation",
    "incident_rate_per_child_day",
    "incident_rollup",
    "incident_spike_weeks",
    "incidents_around_visits",
    "label_spelling_variants",
    "late_extract_repair",
    "latest_school_capacity",
    "load_child_milestone_fact",
    "load_dim_child",
    "load_dim_date",
    "load_dim_employment_status",
    "load_dim_enrollment_status",
    "load_dim_franchise_employee",
    "load_dim_incident_type",
    "load_dim_person",
    "load_dim_program",
    "load_dim_school",
    "load_dim_school_market",
    "load_dim_site_visit_type",
    "load_employment_fact",
    "load_enrollment_fact",
    "load_enrollment_fact_current",
    "load_incident_fact",
    "load_site_visit_fact",
    "monthly_capacity_utilization",
    "orphan_reference_report",
    "over_capacity_periods",
    "person_change_feed",
    "person_history_corrected",
    "predict_child_withdrawal",
    "predict_visit_failure",
    "program_age_profile",
    "program_flow_matrix",
    "program_graduation_odds",
    "quarantine_summary",
    "registration_conversion",
    "school_attribution_drift",
    "school_number_crosswalk",
    "school_peer_groups",
    "school_scorecard",
    "school_transfer_networks",
    "site_visit_pass_rates",
    "site_visit_upsert",
    "staff_tenure_survival",
    "staff_turnover",
    "stream_capacity_windows",
    "stream_child_status",
    "stream_employment_intervals",
    "stream_event_landing",
    "stream_failed_visit_incidents",
    "stream_incident_bursts",
    "stream_incident_fact",
    "stream_person_history",
    "stream_status_lookup",
    "strict_load_audit",
    "top_incident_types",
    "version_fanout_report",
    "warehouse_failure_audit",
    "warehouse_full_load",
    "warehouse_integrity_report",
    "warehouse_next_day_load",
    "warehouse_restart",
    "weekly_enrollment_activity",
]
