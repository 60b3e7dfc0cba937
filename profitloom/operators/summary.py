"""Parse the Summary sheet, which has one row per label and one column per month.

A *line* is the amount for one label, month and workbook. Duplicate months resolve to the rightmost column, and
duplicate labels to the last row. Non-numeric cells parse to null rather than 0, so that an unparseable total is not
mistaken for a real one.

A *statement* is one month's lines as a map from label to amount. It holds only known labels, so it stays small
regardless of sheet length and can be stored as a column on workbook and run rows, avoiding a join.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from profitloom.functions.cells import is_not_blank, number, trim_whitespace
from profitloom.functions.periods import first_month_range, month_range_to_period
from profitloom.functions.sql import (
    let,
    named_columns,
    only_if,
    sql_literal,
    sql_literal_list,
    record,
    case_when,
)
from profitloom.layout import (
    ADDITIVE_HEADERS,
    LENS_MONTHS,
    RUN_KEY,
    SUMMARY_LABELS,
    SUMMARY_SHEET,
    WORKBOOK_KEY,
    WORKBOOK_MONTH_KEY,
)
from profitloom.policy import DEFAULT_POLICY, Policy
from profitloom.skew import join_lookup

_LABEL_EXPR = trim_whitespace("get(cells, 0)")
_IS_LABELLED = f"row_idx > 0 AND {is_not_blank('get(cells, 0)')}"


def line_amount_expr(statement: str, column: str) -> str:
    """Return SQL for a statement's amount for a column such as ``profit``; null if the line is missing or unparseable."""
    return f"{statement}[{sql_literal(SUMMARY_LABELS[column])}]"


def has_headline_expr(statement: str) -> str:
    """Return a SQL predicate that checks whether a statement has both gross and profit."""
    return f"({line_amount_expr(statement, 'gross')} IS NOT NULL AND {line_amount_expr(statement, 'profit')} IS NOT NULL)"


def period_columns_expr(header: str) -> str:
    """Return SQL for an array of each ``period`` in a header and the index (``place``) of its rightmost column."""
    months = f"transform(transform({header}, c -> {first_month_range('c')}), r -> {month_range_to_period('r')})"
    columns = f"transform(months, (month, i) -> {record(period='month', place='i')})"
    is_rightmost = "array_position(reverse(months), c.period) = size(months) - c.place"
    return let("months", months, f"filter({columns}, c -> {is_rightmost})")


def get_header_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return the header row of each Summary sheet."""
    return sheet_rows.filter(f"sheet = '{SUMMARY_SHEET}' AND row_idx = 0")


def get_labelled_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return the Summary data rows that have a label, with the label as ``line_item``."""
    return sheet_rows.filter(f"sheet = '{SUMMARY_SHEET}' AND {_IS_LABELLED}").select(
        "*", *named_columns(line_item=_LABEL_EXPR)
    )


def parse_summary_lines(sheet_rows: DataFrame) -> DataFrame:
    """Unpivot the Summary into one line per workbook, month and label, including unknown labels."""
    rows = (
        get_labelled_rows(sheet_rows)
        .groupBy(*WORKBOOK_KEY, "line_item")
        .agg(*named_columns(cells="max_by(cells, row_idx)"))
    )
    period_columns = get_header_rows(sheet_rows).selectExpr(
        *WORKBOOK_KEY, f"inline({period_columns_expr('cells')})"
    )
    amount = named_columns(amount=number("get(cells, place)"))
    return join_lookup(rows, period_columns, WORKBOOK_KEY).select(
        *WORKBOOK_MONTH_KEY, "line_item", *amount
    )


def build_workbook_statements(
    sheet_rows: DataFrame, lines: Collection[str] = SUMMARY_LABELS
) -> DataFrame:
    """Build ``statements``, a map from period to a statement of the given ``lines``, for each workbook with any line."""
    is_requested = f"row_idx > 0 AND {_LABEL_EXPR} IN ({sql_literal_list(SUMMARY_LABELS[name] for name in lines)})"
    # All other labels collapse into one group with null cells, which only records that the sheet has lines.
    projection = named_columns(
        is_header="row_idx = 0",
        line_item=only_if(is_requested, _LABEL_EXPR),
        cells=only_if(f"row_idx = 0 OR {is_requested}", "cells"),
    )
    statement = f"map_from_arrays(rows.line_item, transform(rows, r -> {number('get(r.cells, column.place)')}))"
    statements = f"map_from_entries(transform({period_columns_expr('header')}, column -> (column.period, {statement})))"
    return (
        sheet_rows.filter(
            f"sheet = '{SUMMARY_SHEET}' AND (row_idx = 0 OR {_IS_LABELLED})"
        )
        .select(*WORKBOOK_KEY, "row_idx", *projection)
        .groupBy(*WORKBOOK_KEY, "is_header", "line_item")
        .agg(*named_columns(cells="max_by(cells, row_idx)"))
        .groupBy(*WORKBOOK_KEY)
        .agg(
            *named_columns(
                header=only_if(
                    "bool_or(NOT is_header)", "max(cells) FILTER (WHERE is_header)"
                ),
                rows="collect_list(struct(line_item, cells)) FILTER (WHERE line_item IS NOT NULL)",
            )
        )
        .select(*WORKBOOK_KEY, *named_columns(statements=statements))
    )


def get_reported_gross(sheet_rows: DataFrame) -> DataFrame:
    """Return the Summary's ``reported_gross`` for each workbook and month."""
    months = build_workbook_statements(sheet_rows, ["gross"]).selectExpr(
        *WORKBOOK_KEY, "explode(statements) AS (period, lines)"
    )
    return months.select(
        *WORKBOOK_MONTH_KEY,
        *named_columns(reported_gross=line_amount_expr("lines", "gross")),
    )


def with_side_statements(runs: DataFrame) -> DataFrame:
    """Add the ``current``, ``mom`` and ``yoy`` statements, null if missing. ``runs`` must include its files' statements."""
    baselines = {
        lens: f"{lens}_statements[add_months(period, {-lag_months})]"
        for lens, lag_months in LENS_MONTHS.items()
    }
    return runs.select(
        "*",
        *named_columns(
            current="IF(has_mom, mom_statements, yoy_statements)[period]", **baselines
        ),
    )


def merged_statement_expr(month: str) -> str:
    """Return SQL for a run's statement for a month, taken entirely from one file, preferring the ``mom`` file."""
    return f"ifnull(mom_statements[{month}], yoy_statements[{month}])"


def merge_run_lines(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each run's lines for every month in its files, with the same file precedence as ``merged_statement_expr``."""
    months = "array_union(ifnull(map_keys(mom_statements), array()), ifnull(map_keys(yoy_statements), array()))"
    source_files = runs.selectExpr("*", f"explode({months}) AS about_period").select(
        *RUN_KEY,
        "about_period",
        *named_columns(
            source_lens="IF(mom_statements[about_period] IS NULL, 'yoy', 'mom')",
            file_id="IF(source_lens = 'mom', mom_file_id, yoy_file_id)",
        ),
    )
    return join_lookup(
        lines.withColumnRenamed("period", "about_period"),
        source_files,
        [*WORKBOOK_KEY, "about_period"],
    )


def reconcile_summary_lines(
    lines: DataFrame, amounts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the Summary lines whose ``gap`` from the matching total of SKU rows or facts exceeds the tolerance."""
    sums = amounts.groupBy(*WORKBOOK_MONTH_KEY).agg(
        *named_columns(**{column: f"sum({column})" for column in ADDITIVE_HEADERS})
    )
    matching_total = case_when(
        "line_item", {header: column for column, header in ADDITIVE_HEADERS.items()}
    )
    return (
        lines.filter(f"line_item IN ({sql_literal_list(ADDITIVE_HEADERS.values())})")
        .join(sums, list(WORKBOOK_MONTH_KEY), "left")
        .select(
            *WORKBOOK_MONTH_KEY,
            "line_item",
            *named_columns(
                summary_amount="amount",
                sku_total=f"ifnull({matching_total}, 0)",
                gap="amount - sku_total",
            ),
        )
        .filter(f"abs(gap) > {policy.tie_tolerance}")
    )
