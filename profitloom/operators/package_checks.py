"""Validate the format and internal consistency of analysis packages, and reconcile them with the workbooks.

Package figures are treated as authoritative: inconsistencies are flagged, never recomputed or corrected.
"""

from pyspark.sql import DataFrame

from profitloom.functions.arithmetic import percent
from profitloom.functions.cells import number
from profitloom.functions.sql import (
    evaluate_once,
    named_columns,
    only_if,
    sql_literal,
    sql_literal_list,
    record,
    explode_rows,
    total,
)
from profitloom.layout import HEADLINE_AMOUNTS, LENSES, RUN_KEY, WORKBOOK_KEY
from profitloom.operators.package_reader import (
    IS_FILE_ROW,
    channel_metrics,
    select_entries,
)
from profitloom.operators.summary import line_amount_expr
from profitloom.package_format import OPTIONAL_COMPONENTS, SUPPORTED_VERSIONS
from profitloom.policy import DEFAULT_POLICY, Policy

# Maximum difference between a stated change (in percent or margin points) and the change implied by its totals.
STATED_CHANGE_TOLERANCE = "0.1"


def find_malformed_components(components_df: DataFrame) -> DataFrame:
    """Return the component files that fail to parse into their expected structure."""
    return components_df.filter(
        f"{IS_FILE_ROW} AND component IS NOT NULL AND entries IS NULL"
    ).select(*RUN_KEY, "file_name")


def inventory(components_df: DataFrame) -> DataFrame:
    """Return one row per package with its load outcome, its ``supplied`` and non-empty components, and entry counts.

    The three non-list components are included as raw text in ``meta``, ``channel`` and ``context``.
    """
    counted_components = {
        "sku_count": "sku_metrics_current",
        "mom_count": "sku_comparisons_mom",
        "yoy_count": "sku_comparisons_yoy",
        "anomalies": "anomaly_flags",
        "warnings": "data_quality_warnings",
    }
    text_components = {
        "meta": "run_metadata",
        "channel": "channel_metrics",
        "context": "report_context",
    }
    filtered_df = components_df.filter(
        f"{IS_FILE_ROW} OR flag.evidence_kind = 'structured'"
    )
    packages_df = filtered_df.groupBy(*RUN_KEY).agg(
        *named_columns(
            **{
                name: f"max(content) FILTER (WHERE component = '{component}')"
                for name, component in text_components.items()
            },
            has_channel="bool_or(component <=> 'channel_metrics')",
            supplied="sort_array(collect_set(component))",
            broken=f"sort_array(collect_set(component) FILTER (WHERE {IS_FILE_ROW} AND entries IS NULL))",
            present="sort_array(collect_set(component) FILTER (WHERE entries > 0 AND component != 'channel_metrics'))",
            schema_version="max(fields['package_schema_version']) FILTER (WHERE component = 'run_metadata')",
            **{
                name: total("entries", f"component = '{component}'")
                for name, component in counted_components.items()
            },
            structured_anomalies=f"count_if(NOT {IS_FILE_ROW})",
        )
    )
    outcome = """CASE
        WHEN NOT has_channel THEN 'no_channel_metrics'
        WHEN size(broken) > 0 THEN 'unreadable'
        ELSE 'loaded'
    END"""
    return packages_df.select(
        "*", *named_columns(outcome=outcome, components_present="size(present)")
    ).drop("has_channel")


def check_consistency(channel_df: DataFrame) -> DataFrame:
    """Compare each stated change in gross, profit and margin with the change implied by the package's totals."""
    metric_by_field = {
        "gross_pct": "gross",
        "profit_pct": "profit",
        "margin_pts": "profit_margin_pct",
    }
    checks = [
        {
            "lens": sql_literal(lens),
            "field": sql_literal(field),
            "stated": f"{lens}.{field}",
            "now": f"current.{metric}",
            "before": f"{lens}.baseline.{metric}",
        }
        for lens in LENSES
        for field, metric in metric_by_field.items()
    ]
    is_margin_change = "field = 'margin_pts'"
    # Multiply by the baseline instead of dividing, so the comparison stays exact at the tolerance boundary.
    pct_within_tolerance = f"""100 * (now - before) BETWEEN (stated - {STATED_CHANGE_TOLERANCE}) * abs(before)
        AND (stated + {STATED_CHANGE_TOLERANCE}) * abs(before)"""
    return (
        channel_df.select(*RUN_KEY, explode_rows(*checks))
        .select(
            *RUN_KEY,
            "lens",
            "field",
            evaluate_once(
                **{name: number(name) for name in ("stated", "now", "before")}
            ),
        )
        .dropna()
        .filter(f"{is_margin_change} OR before != 0")
        .select(
            *RUN_KEY,
            "lens",
            "field",
            "stated",
            *named_columns(
                implied=f"IF({is_margin_change}, now - before, {percent('now - before', 'abs(before)')})",
                consistent=f"IF({is_margin_change}, abs(now - before - stated) <= {STATED_CHANGE_TOLERANCE}, {pct_within_tolerance})",
            ),
        )
    )


def build_loader_flags(components_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Count the validation issues in each loaded package by ``code`` and ``subject``.

    ``inventory_df`` is the output of ``inventory``.
    """

    def explode_issues(**subjects_by_code: str) -> str:
        """Build a generator expression that emits a ``(code, subject)`` row for each element of each code's array."""
        issue_arrays = (
            f"transform(ifnull({array_expr}, array()), s -> {record(code=sql_literal(code), subject='s')})"
            for code, array_expr in subjects_by_code.items()
        )
        return f"inline(concat({', '.join(issue_arrays)}))"

    version = "ifnull(schema_version, '')"
    package_issues = explode_issues(
        missing_component=f"array_except(array({sql_literal_list(OPTIONAL_COMPONENTS)}), present)",
        schema_version_missing=only_if(f"{version} = ''", "array('')"),
        schema_version_unsupported=f"array_except(array({version}), array('', {sql_literal_list(SUPPORTED_VERSIONS)}))",
    )
    text_evidence_df = select_entries(components_df, "flag").filter(
        "evidence_kind = 'text'"
    )
    unknown_warnings_df = select_entries(components_df, "warning").filter("NOT known")
    inconsistent_df = check_consistency(channel_metrics(components_df)).filter(
        "NOT consistent"
    )
    warn_codes = sql_literal_list(
        [
            "schema_version_missing",
            "schema_version_unsupported",
            "internal_inconsistency",
        ]
    )
    return (
        inventory_df.selectExpr(*RUN_KEY, package_issues)
        .union(text_evidence_df.selectExpr(*RUN_KEY, "'anomaly_evidence_text'", "sku"))
        .union(unknown_warnings_df.selectExpr(*RUN_KEY, "'unknown_dq_code'", "code"))
        .union(
            inconsistent_df.selectExpr(
                *RUN_KEY, "'internal_inconsistency'", "concat(lens, '.', field)"
            )
        )
        .fillna("", "subject")
        .groupBy(*RUN_KEY, "code", "subject")
        .agg(
            *named_columns(
                severity=f"IF(code IN ({warn_codes}), 'warn', 'info')",
                occurrences="count(*)",
            )
        )
        .join(inventory_df.filter("outcome = 'loaded'").select(*RUN_KEY), list(RUN_KEY))
    )


def find_workbook_conflicts(
    channel_df: DataFrame, workbooks_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Reconcile each package's headline totals with the most recently landed valid workbook covering its month."""
    latest_statements_df = (
        workbooks_df.filter("status = 'valid'")
        .selectExpr(
            *WORKBOOK_KEY,
            "landed_at",
            "file_name",
            "explode(statements) AS (period, statement)",
        )
        .groupBy(*RUN_KEY)
        .agg(
            *named_columns(
                witness="max_by(struct(file_id, statement), struct(landed_at, file_name))"
            )
        )
    )
    comparisons = [
        {
            "metric": sql_literal(metric),
            "stated": f"current.{metric}",
            "raw_value": line_amount_expr("witness.statement", metric),
        }
        for metric in HEADLINE_AMOUNTS
    ]
    return (
        channel_df.join(latest_statements_df, list(RUN_KEY))
        .select(*RUN_KEY, "witness.file_id", explode_rows(*comparisons))
        .select("*", *named_columns(package_value=number("stated")))
        .select(
            "*",
            *named_columns(
                conflict=f"abs(package_value - raw_value) > {policy.tie_tolerance}"
            ),
        )
        .filter("conflict IS NOT NULL")
        .drop("stated")
    )
