"""Build runs. A run is a shop and month with the workbook selected for each lens.

The *main* file is the ``mom`` workbook, falling back to the ``yoy`` workbook. A run has up to three *sides*:
``current`` is the run's month from the main file, and ``mom`` and ``yoy`` are the baseline months from each lens's own
file. A run with both lenses also has a ``twin`` side, which is the run's month from the ``yoy`` file and is used only
to reconcile the two files. ``UNDATED_SIDES`` hold each file's rows that have no month; any such row fails that file's
load.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from profitloom.functions.periods import get_baseline_period
from profitloom.functions.sql import (
    named_columns,
    only_if,
    sql_literal,
    sql_literal_list,
    record,
    explode_rows,
    map_literals,
)
from profitloom.layout import LENS_MONTHS, LENSES, RUN_KEY

SIDES = ("current", *LENSES)
ANCHOR_SIDE = "twin"
UNDATED_SIDES = {f"{lens}_undated": lens for lens in LENSES}
# Sentinel join key for undated rows. It cannot collide with a real period, which always starts on the first of a month.
UNDATED_SENTINEL = "DATE '1970-01-02'"
LENS_FLAGS = tuple(f"has_{lens}" for lens in LENSES)
IS_PENDING = "old_status IS DISTINCT FROM 'complete'"


def pair_lenses(workbooks: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one run per shop and month with a valid workbook. If a lens has several, the first by file name is used.

    Each workbook column in ``carry`` is passed through as ``mom_<column>`` and ``yoy_<column>``.
    """
    fields = {"file": "file_name", "file_id": "file_id", "sheets": "sheet_names"} | {
        name: name for name in carry
    }
    file_struct = record("landed_at", **fields)
    first_files = {
        lens: f"min_by({file_struct}, (file_name, file_id)) FILTER (WHERE lens = '{lens}')"
        for lens in LENSES
    }
    selected_files = (
        workbooks.filter("status = 'valid'")
        .groupBy(*RUN_KEY)
        .agg(*named_columns(files="count(*)", **first_files))
    )
    return selected_files.select(
        *RUN_KEY,
        *named_columns(
            **{f"has_{lens}": f"{lens} IS NOT NULL" for lens in LENSES},
            **{
                f"{lens}_{field}": f"{lens}.{field}"
                for lens in LENSES
                for field in fields
            },
            main_file_id="ifnull(mom.file_id, yoy.file_id)",
            main_file="ifnull(mom.file, yoy.file)",
            unused_files="files - int(mom IS NOT NULL) - int(yoy IS NOT NULL)",
            ready_at="greatest(mom.landed_at, yoy.landed_at)",
        ),
    )


def mark_latest(runs: DataFrame) -> DataFrame:
    """Add ``is_latest``, true for each shop's latest month. Each window partition has only one row per month."""
    return runs.select(
        "*",
        *named_columns(is_latest="period = max(period) OVER (PARTITION BY shop_id)"),
    )


def with_manifest_status(runs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add each run's manifest status as ``old_status``, along with an ``in_manifest`` flag."""
    entries = manifest.selectExpr(
        *RUN_KEY, "status AS old_status", "true AS in_manifest"
    )
    return runs.join(entries, list(RUN_KEY), "left").fillna(False, "in_manifest")


def explode_lenses(df: DataFrame, **templates: str) -> DataFrame:
    """Explode each row into one row per lens of its run, adding ``lens``, ``baseline_period`` and the given columns.

    ``{lens}`` in a template is replaced with the lens name, as in ``profit_delta="profit_delta_{lens}"``.
    """
    fields = {"lens": "'{lens}'", "has_lens": "has_{lens}"} | templates
    lens_rows = explode_rows(
        *(
            {name: template.format(lens=lens) for name, template in fields.items()}
            for lens in LENSES
        )
    )
    exploded = df.select("*", lens_rows).filter("has_lens")
    return exploded.select(
        *df.columns,
        "lens",
        *templates,
        *named_columns(baseline_period=get_baseline_period("period", "lens")),
    )


def explode_paired_files(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per workbook it uses, adding that file's ``file_id`` and ``sheet_names``."""
    return explode_lenses(runs, file_id="{lens}_file_id", sheet_names="{lens}_sheets")


def explode_sides(runs: DataFrame, sides: Sequence[str] = SIDES) -> DataFrame:
    """Explode each run into one row per available side, with the ``file_id`` and ``about_period`` to read."""
    side_sources = {
        "current": ("main_file_id", "period"),
        **{
            lens: (f"{lens}_file_id", f"add_months(period, {-months_back})")
            for lens, months_back in LENS_MONTHS.items()
        },
        ANCHOR_SIDE: ("IF(has_mom, yoy_file_id, NULL)", "period"),
        **{
            side: (f"{lens}_file_id", UNDATED_SENTINEL)
            for side, lens in UNDATED_SIDES.items()
        },
    }
    rows = [
        {"side": sql_literal(side), "file_id": file_id, "about_period": month}
        for side, (file_id, month) in side_sources.items()
        if side in sides
    ]
    return runs.select(*RUN_KEY, *LENS_FLAGS, explode_rows(*rows)).filter(
        "file_id IS NOT NULL"
    )


def file_side_expr(sides: Sequence[str]) -> str:
    """Return SQL that maps a paired file's ``about_period`` to one of ``sides``, or to null if none matches."""
    side = f"""CASE about_period
        WHEN period THEN IF(lens = 'yoy' AND has_mom, '{ANCHOR_SIDE}', 'current')
        WHEN baseline_period THEN lens
        WHEN {UNDATED_SENTINEL} THEN {map_literals("lens", {lens: side for side, lens in UNDATED_SIDES.items()})}
    END"""
    return only_if(f"{side} IN ({sql_literal_list(sides)})", side)
