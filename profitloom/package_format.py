"""Versioned format of the analysis package: one directory of JSON, CSV and text files per shop and month."""

from profitloom.layout import CONTEXT_FILE

SCHEMA_VERSION = "1.0.0"
SUPPORTED_VERSIONS = (SCHEMA_VERSION,)
CURRENCY = "USD"

# The table components and their fields, in file order.
_COMPARISON_FIELDS = (
    "sku",
    "theme",
    "profit_current",
    "profit_baseline",
    "profit_delta",
    "profit_delta_pct",
    "units_delta",
    "materiality",
)
TABLE_FIELDS = {
    "sku_metrics_current": (
        "sku",
        "name",
        "theme",
        "units",
        "gross",
        "profit",
        "profit_margin_pct",
        "ad_cost",
        "profit_before_ads",
        "break_even_roas",
        "segment",
    ),
    "sku_comparisons_mom": _COMPARISON_FIELDS,
    "sku_comparisons_yoy": _COMPARISON_FIELDS,
    "sku_historical_trends": (
        "sku",
        "theme",
        "period_label",
        "period_end",
        "units",
        "gross",
        "profit",
        "profit_margin_pct",
        "trailing_3m_profit",
        "trailing_6m_avg_units",
        "trend_direction",
    ),
}
# The components stored as JSON arrays, and the fields of their entries.
LIST_FIELDS = {
    "anomaly_flags": (
        "sku",
        "theme",
        "kind",
        "severity",
        "evidence",
        "lenses",
        "pipeline_rule_id",
        "suggested_context",
    ),
    "data_quality_warnings": ("code", "severity", "message", "affects"),
}
OPTIONAL_FIELDS = frozenset(
    {
        "trailing_3m_profit",
        "trailing_6m_avg_units",
        "trend_direction",
        "pipeline_rule_id",
        "suggested_context",
    }
)
TEXT_FIELDS = frozenset(
    {
        "sku",
        "name",
        "theme",
        "segment",
        "materiality",
        "period_label",
        "period_end",
        "trend_direction",
    }
)

# The output file for each component. A table may also be read from NAME.json.
COMPONENT_FILES = {
    "channel_metrics": "channel_metrics.json",
    "run_metadata": "run_metadata.json",
    **{table: f"{table}.csv" for table in TABLE_FIELDS},
    "anomaly_flags": "anomaly_flags.json",
    "data_quality_warnings": "data_quality_warnings.json",
    "report_context": CONTEXT_FILE,
}
FILE_TO_COMPONENT = {file: component for component, file in COMPONENT_FILES.items()} | {
    f"{table}.json": table for table in TABLE_FIELDS
}
OPTIONAL_COMPONENTS = tuple(
    component for component in COMPONENT_FILES if component != "channel_metrics"
)

# The warning codes recognized in this schema version, mapped to user-facing explanations.
KNOWN_WARNING_CODES = {
    "unsettled_payouts": "Fees on unpaid orders are still to come, so the margin will settle lower.",
    "unmapped_ads": "This ad cost is in the shop's total but in no SKU's result.",
    "canceled_shipping": "Postage was spent on orders that brought no revenue.",
    "unallocated_credit": "The shop's total and the sum of its SKUs differ by this credit.",
    "missing_history": "There are too few stored months to rely on trends.",
    "low_volume": "So few units sold that chance can explain the movement.",
    "raw_vs_package_conflict": "A workbook gives another figure; the package's own is shown.",
    "ad_cost_mapping_gap": "SKU results look better than they are by the ad cost not traced to them.",
    "yoy_bridge_residual": "The yearly bridge does not add up to the yearly change in profit.",
}
