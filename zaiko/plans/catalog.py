"""Where each job lives: job name -> module defining a function of that name.

Every job function takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

import importlib

_MODULES = {
    "zaiko.plans.comparison": [
        "product_totals",
        "snapshot_alignment",
        "latest_shelf",
        "shelf_labels",
        "shelf_sort_order",
        "store_comparison",
        "workbook_comparison",
        "workbook_product_totals",
        "store_dashboards",
        "report_headers",
    ],
    "zaiko.plans.ingest": [
        "canonical_codes",
        "quantity_coercion",
        "master_dedup",
        "master_lookup",
        "uncoded_lines",
        "repeated_lines",
        "table_ingest",
        "workbook_scan",
        "sheet_catalog",
        "sheet_roles",
        "column_bindings",
        "workbook_ingest",
        "stock_line_projection",
        "master_sheet_projection",
        "load_error_details",
        "unbound_headers",
        "slot_upsert",
        "late_uploads",
        "snapshot_sequence",
        "stores_not_compared",
        "reupload_changes",
    ],
    "zaiko.plans.views": [
        "comparison_summary",
        "rate_labels",
        "warehouse_rows",
        "search_products",
        "restocked_products",
        "new_products",
        "out_of_stock",
        "stock_bands",
        "decrease_within",
        "increase_within",
        "doubled_stock",
        "combined_filters",
        "match_count",
        "filtered_report_export",
        "requested_reports",
        "report_workbooks",
    ],
    "zaiko.plans.analysis": [
        "unknown_code_audit",
        "unknown_code_names",
        "master_name_conflicts",
        "rename_candidates",
        "shelf_moves",
        "consecutive_changes",
        "latest_period_change",
        "store_stock_trend",
        "negative_stock",
        "top_movers",
        "chain_product_rollup",
        "shelf_stock_summary",
        "chain_launches",
        "stockout_spells",
        "transfer_sources",
    ],
    "zaiko.plans.masters": [
        "change_causes",
        "master_history",
        "name_spellings",
        "uncounted_products",
    ],
    "zaiko.plans.history": [
        "history_save",
        "history_save_restart",
        "history_list",
        "history_replay",
        "history_clear",
        "history_report_export",
    ],
    "zaiko.plans.backfill": [
        "history_backfill",
        "comparison_history_diff",
    ],
    "zaiko.plans.estimates": [
        "approx_distinct_products",
        "approx_stock_quantiles",
        "heavy_hitter_codes",
        "recount_sample",
        "similar_assortments",
        "product_identity_clusters",
        "stockout_risk_model",
        "stock_forecast",
        "count_anomaly_scores",
    ],
}

JOB_MODULES = {job: module for module, jobs in _MODULES.items() for job in jobs}


def job(name: str):
    """The job function of the given name."""
    return getattr(importlib.import_module(JOB_MODULES[name]), name)


def jobs_of(module: str) -> list[str]:
    """The names of a module's jobs."""
    return list(_MODULES[module])
