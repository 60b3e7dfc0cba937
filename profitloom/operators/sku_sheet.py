"""Transform raw SKU sheet rows into facts.

A *fact* has the grain of one SKU per month and workbook: amounts are summed over its rows, and each descriptive column
takes the first non-null value in sheet order. A fact is *active* if its units are positive. Callers specify the
columns they need, because parsing text into numbers is the most expensive step of the analysis.

Raw rows are never shuffled for the join to their run. A small set of runs is broadcast, which filters out unneeded
rows before their cells are parsed. Otherwise the rows are aggregated into facts before the join, so that duplicates
are combined map-side.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.cells import is_not_blank, is_number, number_or_zero
from profitloom.functions.periods import first_month_range, month_range_to_period
from profitloom.functions.sql import evaluate_once, named_columns, only_if, total
from profitloom.layout import (
    ADDITIVE_HEADERS,
    HEADLINE_AMOUNTS,
    RUN_KEY,
    WORKBOOK_KEY,
    WORKBOOK_MONTH_KEY,
)
from profitloom.operators.runs import LENS_FLAGS, UNDATED_SENTINEL, file_side_expr
from profitloom.skew import fits_broadcast, join_lookup
from profitloom.sources.sieve import Sieve


def with_period(sku_rows: DataFrame) -> DataFrame:
    """Add the ``period`` parsed from ``date_range``, or null if it cannot be parsed."""
    with_range = sku_rows.select(
        "*", *named_columns(month_range=first_month_range("date_range"))
    )
    return with_range.select(
        "*", evaluate_once(period=month_range_to_period("month_range"))
    ).drop("month_range")


def filter_valid_rows(sku_rows: DataFrame) -> DataFrame:
    """Return the rows that have a SKU and a valid month, with ``period`` added."""
    return with_period(sku_rows).filter("sku IS NOT NULL AND period IS NOT NULL")


def filter_invalid_rows(sku_rows: DataFrame) -> DataFrame:
    """Return the raw rows that lack a SKU or a valid month, with a rejection ``reason``."""
    rejected = (
        with_period(sku_rows).filter("sku IS NULL OR period IS NULL").drop("period")
    )
    return rejected.select(
        "*", *named_columns(reason="IF(sku IS NULL, 'no_sku', 'bad_date_range')")
    )


def drop_dormant_rows(
    df: DataFrame, amounts: Collection[str], unless: str = "false"
) -> DataFrame:
    """Drop rows whose raw amounts are all ``'0'`` or null, so that most of a catalogue is never parsed.

    A dormant row may still be the first row for its SKU, so use the ``unless`` condition to retain rows whose
    descriptive columns are needed. Without that condition, the filter is pushed down to the scan.
    """
    return df.filter(" OR ".join([unless, *(f"{amount} != '0'" for amount in amounts)]))


def with_amounts(df: DataFrame, amounts: Collection[str]) -> DataFrame:
    """Parse the amount columns from text to decimals, treating non-numeric values as 0.

    A single array transform keeps the generated code small enough for the JVM to compile, for any number of columns.
    """
    parsed = df.select(
        "*",
        *named_columns(
            parsed=f"transform(array({', '.join(amounts)}), c -> {number_or_zero('c')})"
        ),
    )
    return parsed.withColumns(
        {name: F.expr(f"parsed[{index}]") for index, name in enumerate(amounts)}
    ).drop("parsed")


def first_non_null_expr(column: str, condition: str = "true") -> str:
    """Return a SQL aggregate for the first non-null value of a descriptive column in sheet order."""
    return f"min_by({column}, {only_if(f'{condition} AND {column} IS NOT NULL', 'row_idx')})"


def build_workbook_facts(
    sku_rows: DataFrame,
    amounts: Collection[str] = HEADLINE_AMOUNTS,
    descriptive: Collection[str] = (),
) -> DataFrame:
    """Build the facts for every workbook and month, including dormant SKUs. ``amounts`` must include ``units``.

    Rows with descriptive columns are wide and force a sort-based aggregation. Their keys are therefore counted first,
    and rows whose key is known to be unique are projected directly to facts, without a sort or a shuffle.
    """
    valid_rows = filter_valid_rows(sku_rows)
    key = [*WORKBOOK_MONTH_KEY, "sku"]
    if not descriptive:
        return _aggregate_by_sku(valid_rows, WORKBOOK_MONTH_KEY, amounts, descriptive)
    hashed = valid_rows.select(
        "*", *named_columns(fact_hash=f"xxhash64({', '.join(key)})")
    )
    duplicate_filter = Sieve(
        hashed.groupBy("fact_hash").count().filter("count > 1"), ["fact_hash"]
    )
    single_row_facts = with_amounts(duplicate_filter.rest(hashed), amounts).select(
        *key,
        *descriptive,
        *amounts,
        *named_columns(source_rows="1L", active="units > 0"),
    )
    return _aggregate_by_sku(
        duplicate_filter.sift(hashed), WORKBOOK_MONTH_KEY, amounts, descriptive
    ).unionByName(single_row_facts)


def build_active_facts(
    sku_rows: DataFrame, amounts: Collection[str] = HEADLINE_AMOUNTS
) -> DataFrame:
    """Build the active facts for every workbook and month, without descriptive columns."""
    return (
        build_workbook_facts(drop_dormant_rows(sku_rows, amounts), amounts)
        .filter("active")
        .drop("source_rows")
    )


def _with_side_join_key(sku_rows: DataFrame) -> DataFrame:
    """Return the rows that have a SKU, with the ``about_period`` key used to join them to sides."""
    if "about_period" in sku_rows.columns:
        return sku_rows
    dated = with_period(sku_rows.filter("sku IS NOT NULL"))
    return dated.select(
        "*", *named_columns(about_period=f"ifnull(period, {UNDATED_SENTINEL})")
    ).drop("period")


def broadcast_join_sides(sku_rows: DataFrame, sides: DataFrame) -> DataFrame:
    """Join sheet rows to the sides of each run. ``sides`` must satisfy ``fits_broadcast``."""
    return _with_side_join_key(sku_rows).join(
        F.broadcast(sides), [*WORKBOOK_KEY, "about_period"]
    )


def broadcast_join_files(
    sku_rows: DataFrame, files: DataFrame, sides: Sequence[str]
) -> DataFrame:
    """Join sheet rows to each run's paired files, keeping the given ``sides``. ``files`` must satisfy ``fits_broadcast``."""
    joined = _with_side_join_key(sku_rows).join(F.broadcast(files), list(WORKBOOK_KEY))
    return joined.select("*", *named_columns(side=file_side_expr(sides))).filter(
        "side IS NOT NULL"
    )


def with_side_candidate_flag(
    sku_rows: DataFrame, sides: DataFrame, flag_column: str
) -> DataFrame:
    """Return the rows that have a SKU, flagging matches to ``sides`` with rare false positives and no false negatives."""
    return Sieve(sides, [*WORKBOOK_KEY, "about_period"]).mark(
        _with_side_join_key(sku_rows), flag_column
    )


def build_side_facts_at_scale(
    sku_rows: DataFrame,
    sides: DataFrame,
    amounts: Collection[str],
    descriptive: Collection[str],
) -> DataFrame:
    """Build the facts for each run and side, aggregating before the join so that ``sides`` can be any size."""
    facts = _aggregate_by_sku(
        _with_side_join_key(sku_rows),
        [*WORKBOOK_KEY, "about_period"],
        amounts,
        descriptive,
    )
    return join_lookup(facts, sides, [*WORKBOOK_KEY, "about_period"])


def build_side_facts(
    sku_rows: DataFrame,
    sides: DataFrame,
    amounts: Collection[str] = HEADLINE_AMOUNTS,
    descriptive: Collection[str] = (),
) -> DataFrame:
    """Build the facts for each run and side. Dormant facts may be omitted. ``amounts`` must include ``units``."""
    side_key = [*RUN_KEY, *LENS_FLAGS, "side"]
    rows = sku_rows if descriptive else drop_dormant_rows(sku_rows, amounts)
    if fits_broadcast(sides):
        facts = _aggregate_by_sku(
            broadcast_join_sides(rows, sides), side_key, amounts, descriptive
        )
    else:
        facts = build_side_facts_at_scale(rows, sides, amounts, descriptive)
    return facts.select(*side_key, "sku", *descriptive, *amounts, "active")


def _aggregate_by_sku(
    df: DataFrame,
    group_key: Sequence[str],
    amounts: Collection[str],
    descriptive: Collection[str],
) -> DataFrame:
    return (
        with_amounts(df, amounts)
        .groupBy(*group_key, "sku")
        .agg(
            *named_columns(
                **{column: first_non_null_expr(column) for column in descriptive},
                **{column: f"sum({column})" for column in amounts},
                source_rows="count(*)",
                active="sum(units) > 0",
            )
        )
    )


def audit_sku_rows(sku_rows: DataFrame) -> DataFrame:
    """Count, per workbook, the rows and cells that are dropped, coerced to zero or merged when building facts."""
    cells = f"array({', '.join(ADDITIVE_HEADERS)})"
    non_numeric_cells = f"filter({cells}, c -> c IS NULL OR NOT {is_number('c')})"
    malformed_count = f"size(filter(unread, c -> {is_not_blank('c')}))"
    sku_counts = (
        with_period(sku_rows)
        .select("*", *named_columns(unread=non_numeric_cells))
        .select(
            *WORKBOOK_MONTH_KEY,
            "sku",
            "row_idx",
            *named_columns(unread="size(unread)", junk=malformed_count),
        )
        .groupBy(*WORKBOOK_MONTH_KEY, "sku")
        .agg(
            *named_columns(
                size="count(*)",
                first_row="min(row_idx)",
                blank="sum(unread - junk)",
                junk="sum(junk)",
            )
        )
    )
    is_undated = "sku IS NOT NULL AND period IS NULL"
    is_valid = "sku IS NOT NULL AND period IS NOT NULL"
    return sku_counts.groupBy(*WORKBOOK_KEY).agg(
        *named_columns(
            raw_rows="sum(size)",
            keyless_rows=total("size", "sku IS NULL"),
            bad_range_rows=total("size", is_undated),
            first_bad_row=f"min({only_if(is_undated, 'first_row')})",
            blank_cells=total("blank", is_valid),
            junk_cells=total("junk", is_valid),
            fact_count=f"count_if({is_valid})",
            duplicate_groups=f"count_if({is_valid} AND size > 1)",
            merged_rows=total("size - 1", is_valid),
        )
    )


def compute_control_totals(facts: DataFrame) -> DataFrame:
    """Return SKU counts and headline totals per workbook and month, for all SKUs and for active SKUs."""
    return facts.groupBy(*WORKBOOK_MONTH_KEY).agg(
        *named_columns(
            skus="count(*)",
            active_skus="count_if(active)",
            **{amount: f"sum({amount})" for amount in HEADLINE_AMOUNTS},
            **{
                f"active_{amount}": total(amount, "active")
                for amount in HEADLINE_AMOUNTS
            },
            idle_loss_makers="count_if(NOT active AND profit < 0)",
        )
    )
