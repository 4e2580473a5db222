"""Registry of all jobs. Each is called as ``job(spark, source, **options)``."""

from tallywatch.plans.clients.baseline import client_amount_baseline
from tallywatch.plans.clients.links import fraud_link_distance, linked_client_groups
from tallywatch.plans.clients.profiles import (
    client_alert_concentration,
    client_cohort_rates,
    client_scorecard,
    client_tiers,
    repeat_rfi_friction,
)
from tallywatch.plans.clients.velocity import client_velocity
from tallywatch.plans.dashboard.checks import publish_checks
from tallywatch.plans.dashboard.payment_reports import (
    amount_band_funnel,
    fraud_trend,
    period_alert_trend,
    weekly_core,
)
from tallywatch.plans.dashboard.refresh import (
    dashboard_refresh,
    refresh_and_publish,
    run_summary,
    snapshot_diff,
)
from tallywatch.plans.dashboard.rule_reports import top_rules, weekly_verification_hits
from tallywatch.plans.dashboard.sections import (
    amount_band_section,
    fraud_trend_section,
    period_trend_section,
    top_rules_section,
    weekly_alert_section,
    weekly_fraud_section,
    weekly_rfi_section,
    weekly_segment_section,
)
from tallywatch.plans.estimates.sampling import review_sample
from tallywatch.plans.estimates.sketches import (
    approx_amount_percentiles,
    approx_heavy_alert_sources,
    approx_rolling_clients,
    approx_rule_clients,
)
from tallywatch.plans.models.anomalies import client_week_anomalies
from tallywatch.plans.models.forecast import alert_volume_forecast
from tallywatch.plans.models.peers import (
    client_behaviour_clusters,
    client_tier_inference,
)
from tallywatch.plans.models.rule_mining import missed_fraud_rule_mining
from tallywatch.plans.models.scoring import alert_triage_model, fraud_risk_model
from tallywatch.plans.quality.consistency import outcome_flag_audit, unlisted_rule_audit
from tallywatch.plans.quality.evaluation_log import (
    evaluation_coverage,
    evaluation_latency,
    hit_count_reconciliation,
    payload_health,
)
from tallywatch.plans.quality.payments import (
    duplicate_txn_audit,
    late_arrival_profile,
    source_load_audit,
)
from tallywatch.plans.rules.activity import (
    rule_alert_spikes,
    rule_change_impact,
    rule_week_stats,
    weekly_rule_ranking,
)
from tallywatch.plans.rules.catalogue import (
    current_rule_versions,
    rule_version_history,
    verification_rules,
)
from tallywatch.plans.rules.hits import (
    dormant_rules,
    point_in_time_verification_hits,
    rule_hit_rates,
    verification_hits,
)
from tallywatch.plans.rules.redundancy import (
    frequent_rule_sets,
    greedy_rule_cover,
    rule_overlap_pairs,
)
from tallywatch.plans.rules.tuning import (
    amount_floor_backtest,
    rule_effectiveness,
    rule_top_clients,
)
from tallywatch.plans.tables.backfill import weekly_report_backfill
from tallywatch.plans.tables.cleaning import (
    eligibility_waterfall,
    eligible_txns,
    rule_results_flat,
)
from tallywatch.plans.tables.corrections import (
    report_restatement_diff,
    txn_corrections_merge,
)
from tallywatch.plans.tables.rollups import (
    daily_outcome_rollup,
    incremental_rollup_refresh,
)
from tallywatch.plans.trends.changes import (
    alert_change_drivers,
    alert_rate_mix_shift,
    week_over_week_trend,
)
from tallywatch.plans.trends.cube import outcome_cube
from tallywatch.plans.trends.outcomes import target_attainment, weekly_fraud_recall
from tallywatch.streaming.bursts import stream_alert_bursts
from tallywatch.streaming.ingest import stream_corrections_upsert, stream_txn_ingest
from tallywatch.streaming.matching import stream_hit_txn_match
from tallywatch.streaming.totals import (
    stream_alert_rate_monitor,
    stream_rule_leaderboard,
    stream_verification_hits,
    stream_weekly_core,
)

__all__ = [
    # Dashboard
    "dashboard_refresh",
    "refresh_and_publish",
    "weekly_core",
    "weekly_verification_hits",
    "top_rules",
    "period_alert_trend",
    "fraud_trend",
    "amount_band_funnel",
    "weekly_alert_section",
    "weekly_segment_section",
    "weekly_rfi_section",
    "weekly_fraud_section",
    "period_trend_section",
    "fraud_trend_section",
    "top_rules_section",
    "amount_band_section",
    "publish_checks",
    "run_summary",
    "snapshot_diff",
    # Tables
    "eligible_txns",
    "eligibility_waterfall",
    "rule_results_flat",
    "daily_outcome_rollup",
    "incremental_rollup_refresh",
    "txn_corrections_merge",
    "report_restatement_diff",
    "weekly_report_backfill",
    # Quality
    "source_load_audit",
    "payload_health",
    "late_arrival_profile",
    "duplicate_txn_audit",
    "evaluation_coverage",
    "hit_count_reconciliation",
    "evaluation_latency",
    "outcome_flag_audit",
    "unlisted_rule_audit",
    # Rules
    "current_rule_versions",
    "verification_rules",
    "verification_hits",
    "rule_week_stats",
    "rule_version_history",
    "rule_effectiveness",
    "rule_overlap_pairs",
    "frequent_rule_sets",
    "weekly_rule_ranking",
    "rule_alert_spikes",
    "rule_hit_rates",
    "point_in_time_verification_hits",
    "rule_change_impact",
    "dormant_rules",
    "rule_top_clients",
    "amount_floor_backtest",
    "greedy_rule_cover",
    # Trends
    "weekly_fraud_recall",
    "week_over_week_trend",
    "alert_rate_mix_shift",
    "alert_change_drivers",
    "target_attainment",
    "outcome_cube",
    # Clients
    "client_tiers",
    "client_scorecard",
    "client_alert_concentration",
    "client_cohort_rates",
    "repeat_rfi_friction",
    "client_velocity",
    "linked_client_groups",
    "fraud_link_distance",
    "client_amount_baseline",
    # Estimates
    "approx_rule_clients",
    "approx_rolling_clients",
    "approx_amount_percentiles",
    "approx_heavy_alert_sources",
    "review_sample",
    # Models
    "fraud_risk_model",
    "alert_triage_model",
    "alert_volume_forecast",
    "client_behaviour_clusters",
    "client_tier_inference",
    "client_week_anomalies",
    "missed_fraud_rule_mining",
    # Streaming
    "stream_weekly_core",
    "stream_alert_rate_monitor",
    "stream_verification_hits",
    "stream_hit_txn_match",
    "stream_txn_ingest",
    "stream_corrections_upsert",
    "stream_alert_bursts",
    "stream_rule_leaderboard",
]
