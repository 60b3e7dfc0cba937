"""Validate landed files as workbooks and report why invalid files are rejected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.cells import is_not_blank, trim_whitespace
from profitloom.functions.periods import (
    all_month_ranges,
    has_month_range,
    month_range_to_period,
)
from profitloom.functions.sql import (
    evaluate_once,
    named_columns,
    only_if,
    sql_literal,
    sql_literal_list,
)
from profitloom.layout import (
    CONTEXT_FILE,
    HEADER_SEARCH_ROWS,
    KEY_HEADERS,
    LENS_MONTHS,
    QUALITY_SHEETS,
    REQUIRED_HEADERS,
    REQUIRED_SHEETS,
    SKU_SHEET,
    SKU_SHEET_HEADERS,
    SUMMARY_SHEET,
    WORKBOOK_KEY,
)

# Matches the two months in a workbook's file name, e.g. "2025.03 vs 2025.04" or "2024_04_vs_2025_04".
_MONTH_PAIR_PATTERN = r"[0-9]{4}[._-][0-9]{2}[_\s]*vs[_\s]*[0-9]{4}[._-][0-9]{2}"

# Workbooks end in .xlsm. Exclude editor lock files ("~$" prefix) and hidden files ("." prefix).
_IS_WORKBOOK = """is_file AND endswith(lower(file_name), '.xlsm')
    AND NOT startswith(file_name, '~$') AND NOT startswith(file_name, '.')"""


def has_sheet_expr(sheet_expr: str) -> str:
    """Return a SQL predicate that checks whether ``sheet_names`` contains ``sheet_expr``. It never evaluates to null."""
    return f"coalesce(array_contains(sheet_names, {sheet_expr}), false)"


def parse_file_names(files: DataFrame) -> DataFrame:
    """Parse ``period``, ``baseline_period`` and ``lens`` from each file name, setting ``name_fault`` if it is invalid.

    The later month is the period, regardless of the order in the name. Also supports streaming DataFrames.
    """

    def parse_month_expr(start: int) -> str:
        year = f"int(substr(month_pair, {start}, 4))"
        month = f"substr(month_pair, {start + 5}, 2)"
        return only_if(
            f"{month} BETWEEN '01' AND '12'", f"make_date({year}, int({month}), 1)"
        )

    lens_cases = " ".join(
        f"WHEN {months} THEN '{lens}'" for lens, months in LENS_MONTHS.items()
    )
    return (
        files.select(
            "*",
            *named_columns(
                month_pair=f"regexp_extract(file_name, {sql_literal(_MONTH_PAIR_PATTERN)}, 0)"
            ),
        )
        .select(
            "*",
            evaluate_once(
                first_month=parse_month_expr(1), second_month=parse_month_expr(-7)
            ),
        )
        .select(
            *files.columns,
            *named_columns(
                period="greatest(first_month, second_month)",
                baseline_period="least(first_month, second_month)",
                lens=f"CASE abs(months_between(first_month, second_month)) {lens_cases} END",
                name_fault=f"""CASE
                    WHEN NOT ({_IS_WORKBOOK}) THEN 'ignored'
                    WHEN month_pair = '' THEN 'no_periods'
                    WHEN first_month IS NULL OR second_month IS NULL THEN 'bad_month'
                    WHEN lens IS NULL THEN 'bad_gap'
                END""",
            ),
        )
    )


def profile_workbooks(sheet_rows: DataFrame) -> DataFrame:
    """Profile each workbook in a single pass over its sheet rows.

    Returns the months ``mentioned`` anywhere on the Summary sheet, whether that sheet's first row contains a month, and
    the SKU sheet's ``header_row`` with sorted lists of missing and unknown columns. Whitespace is trimmed to locate the
    header row but not to validate its column names, which matches how the sheet is read.
    """
    row_text = "array_join(cells, '|')"
    missing_keys = f"array_except(array({sql_literal_list(KEY_HEADERS.values())}), transform(cells, c -> {trim_whitespace('c')}))"
    is_summary, is_sku_sheet = (
        f"sheet = '{sheet}'" for sheet in (SUMMARY_SHEET, SKU_SHEET)
    )
    is_month_candidate = f"{is_summary} AND contains({row_text}, '/')"
    is_header_candidate = f"{is_sku_sheet} AND row_idx < {HEADER_SEARCH_ROWS} AND size(cells) >= {len(KEY_HEADERS)}"
    return (
        sheet_rows.filter(f"({is_month_candidate}) OR ({is_header_candidate})")
        .select(
            "*",
            *named_columns(is_header=f"{is_sku_sheet} AND size({missing_keys}) = 0"),
        )
        .selectExpr(
            "*",
            f"explode_outer({only_if(is_summary, all_month_ranges(row_text))}) AS month_range",
        )
        .groupBy(*WORKBOOK_KEY)
        .agg(
            *named_columns(
                mentioned=f"collect_set({month_range_to_period('month_range')})",
                has_summary_header="bool_or(row_idx = 0 AND month_range IS NOT NULL)",
                header_row="min(row_idx) FILTER (WHERE is_header)",
                header="min_by(cells, row_idx) FILTER (WHERE is_header)",
            )
        )
        .select(
            "*",
            *named_columns(
                names=f"filter(header, c -> {is_not_blank('c')})",
                missing_required=f"sort_array(array_except(array({sql_literal_list(REQUIRED_HEADERS)}), names))",
                unknown_columns=f"sort_array(array_except(names, array({sql_literal_list(SKU_SHEET_HEADERS.values())})))",
            ),
        )
        .drop("header", "names")
    )


def validate_workbooks(files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Add each file's profile and ``status``. A file is ``valid`` if its Summary sheet contains both months in its name.

    ``period``, ``baseline_period`` and ``lens`` are null for invalid files.
    """
    status_expr = f"""CASE
        WHEN name_fault IS NOT NULL THEN name_fault
        WHEN NOT {has_sheet_expr(sql_literal(SUMMARY_SHEET))} THEN 'no_summary'
        WHEN array_contains(mentioned, period) AND array_contains(mentioned, baseline_period) THEN 'valid'
        ELSE 'header_mismatch'
    END"""
    validated_cols = {
        name: F.expr(only_if("status = 'valid'", name))
        for name in ("period", "baseline_period", "lens")
    }
    profiled = parse_file_names(files).join(
        profile_workbooks(sheet_rows), list(WORKBOOK_KEY), "left"
    )
    return (
        profiled.select("*", *named_columns(status=status_expr))
        .withColumns(validated_cols)
        .drop("name_fault", "mentioned")
    )


def sheet_presence(
    files: DataFrame,
    sheet_rows: DataFrame,
    sku_rows: DataFrame,
    quality_rows: DataFrame,
) -> DataFrame:
    """Return one row per workbook and expected sheet, with a ``state`` of ``absent``, ``empty`` or ``filled``."""
    sheet_key = [*WORKBOOK_KEY, "sheet"]
    data_rows = (
        sheet_rows.filter(f"sheet = '{SUMMARY_SHEET}'")
        .select(*sheet_key)
        .union(sku_rows.selectExpr(*WORKBOOK_KEY, sql_literal(SKU_SHEET)))
        .union(
            quality_rows.filter(
                f"sheet IN ({sql_literal_list(QUALITY_SHEETS)})"
            ).select(*sheet_key)
        )
    )
    expected_sheets = files.filter(_IS_WORKBOOK).selectExpr(
        *WORKBOOK_KEY,
        "sheet_names",
        f"explode(array({sql_literal_list(REQUIRED_SHEETS + QUALITY_SHEETS)})) AS sheet",
    )
    return expected_sheets.join(
        data_rows.groupBy(*sheet_key).count(), sheet_key, "left"
    ).select(
        *sheet_key,
        *named_columns(
            required=f"sheet IN ({sql_literal_list(REQUIRED_SHEETS)})",
            data_rows=only_if(has_sheet_expr("sheet"), "ifnull(count, 0)"),
            state="CASE WHEN data_rows > 0 THEN 'filled' WHEN data_rows = 0 THEN 'empty' ELSE 'absent' END",
        ),
    )


def with_sheet_outcome(workbooks: DataFrame) -> DataFrame:
    """Add each validated file's preliminary ``outcome`` without reading SKU rows; see ``outcome_with_date_check_expr``."""
    outcome_expr = f"""CASE
        WHEN status != 'valid' THEN status
        WHEN NOT {has_sheet_expr(sql_literal(SKU_SHEET))} THEN 'missing_sheet'
        WHEN header_row IS NULL THEN 'no_header'
        WHEN size(missing_required) > 0 THEN 'missing_column'
        WHEN NOT has_summary_header THEN 'no_summary_header'
        ELSE 'loaded'
    END"""
    return workbooks.select("*", *named_columns(outcome=outcome_expr))


def outcome_with_date_check_expr(outcome: str, has_undated_rows: str) -> str:
    """Return SQL that overrides ``outcome`` with ``bad_date_range`` if any SKU row has no month range.

    This takes precedence over ``no_summary_header`` because SKU rows are read before the Summary sheet.
    """
    return f"IF({has_undated_rows} AND {outcome} IN ('loaded', 'no_summary_header'), 'bad_date_range', {outcome})"


def with_load_outcome(workbooks: DataFrame, sku_rows: DataFrame) -> DataFrame:
    """Add each validated file's ``outcome``: ``loaded``, or the first error in read order."""
    date_checks = sku_rows.filter("sku IS NOT NULL").select(
        *WORKBOOK_KEY, evaluate_once(is_dated=has_month_range("date_range"))
    )
    undated_counts = date_checks.filter("NOT is_dated").groupBy(*WORKBOOK_KEY).count()
    joined = with_sheet_outcome(workbooks).join(
        undated_counts, list(WORKBOOK_KEY), "left"
    )
    return joined.select(
        *workbooks.columns,
        *named_columns(outcome=outcome_with_date_check_expr("outcome", "count > 0")),
    )


def get_operator_notes(files: DataFrame) -> DataFrame:
    """Return the latest non-blank operator ``note`` for each shop that has one."""
    notes = files.filter(
        f"file_name = '{CONTEXT_FILE}' AND {is_not_blank('note_text')}"
    )
    return notes.groupBy("shop_id").agg(
        *named_columns(note="max_by(note_text, struct(landed_at, file_id))")
    )
