"""Registry of the reports available from the CLI. Each report takes ``(spark, folder)``."""

from spoolhouse.models import material, thickness
from spoolhouse.plans import quarantine
from spoolhouse.reports import (
    capture,
    history,
    inches,
    landing,
    lookups,
    names,
    quality,
    sizing,
    snapshots,
)

REPORTS = {
    report.__name__: report
    for report in (
        landing.landing_batch_audit,
        landing.latest_part_versions,
        landing.lookback_coverage,
        landing.merge_metrics_by_batch,
        landing.part_version_history,
        landing.scans_with_part_version,
        landing.snapshot_column_changes,
        landing.source_landing_reconcile,
        quality.broken_references,
        quality.column_profile,
        quality.snake_case_column_map,
        quarantine.timestamp_text_quarantine,
        lookups.enrich_factored_diameter,
        lookups.enrichment_gap_report,
        lookups.nearest_nominal_size,
        lookups.parse_nominal_sizes,
        lookups.wall_band_check,
        inches.assembly_inches_rollup,
        inches.factored_diameter_rollup,
        inches.inches_by_cleaned_name,
        inches.model_inches_by_batch,
        inches.weekly_welded_inches,
        inches.weld_minutes_fit,
        names.name_rule_impact,
        names.name_typo_clusters,
        names.name_variant_groups,
        names.similar_name_pairs,
        names.stop_word_candidates,
        capture.cdc_backfill_plan,
        capture.cdc_changed_columns,
        capture.cdc_cutover_check,
        capture.cdc_instance_cutover,
        capture.cdc_lsn_windows,
        capture.cdc_net_changes,
        capture.cdc_transaction_summary,
        capture.cdc_window_audit,
        history.cdc_job_cost_totals,
        history.cdc_mask_audit,
        history.cdc_month_end_balances,
        history.cdc_record_history,
        history.cdc_sequence_faults,
        snapshots.cdc_snapshot_reconcile,
        sizing.approx_distinct_keys,
        sizing.approx_ingest_lag,
        sizing.cdc_hot_records,
        sizing.extract_split_points,
        material.predict_material_factor,
        thickness.impute_wall_thickness,
    )
}
