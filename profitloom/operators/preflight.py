"""Blocking checks that a run must pass before any of its output is written."""

from pyspark.sql import DataFrame

from profitloom.functions.sql import named_columns, only_if, total
from profitloom.layout import RUN_KEY
from profitloom.operators.landing import outcome_with_date_check_expr
from profitloom.operators.runs import ANCHOR_SIDE, UNDATED_SIDES
from profitloom.operators.summary import has_headline_expr, with_side_statements
from profitloom.policy import DEFAULT_POLICY, Policy

# The SKU sheet sides and Summary lines needed to compute a verdict.
ANCHOR_SIDES = ("current", ANCHOR_SIDE)
VERDICT_LINES = ("gross", "profit")

# A run without Summary totals cannot produce a package, but its SKU metrics are valid and belong in the history.
IS_READY = "verdict = 'ready'"
IS_RECORDABLE = "verdict IN ('ready', 'channel_missing')"


def check_anchor_totals(
    runs: DataFrame, panel: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check that a run's two workbooks report the same totals for the month they share.

    Adds the gap columns (``yoy`` file total minus ``mom`` file total) and the ``anchor`` status. A run with one
    workbook is ``skipped``. The panel must include ``ANCHOR_SIDES``. If it also includes ``UNDATED_SIDES``, the load
    outcomes of the runs' files are updated with the undated-row check in the same pass.
    """
    gaps = {
        f"catalog_{measure}_gap": f"{total(f'twin_{measure}')} - {total(measure)}"
        for measure in ("gross", "profit")
    }
    for measure in ("gross", "profit", "units"):
        gaps[f"active_{measure}_gap"] = (
            f"{total(f'twin_{measure}', 'twin_units > 0')} - {total(measure, 'active')}"
        )
    status = f"""CASE
        WHEN NOT (has_mom AND has_yoy) THEN 'skipped'
        WHEN greatest({", ".join(f"abs({name})" for name in gaps)}) > {policy.tie_tolerance} THEN 'mismatch'
        ELSE 'ok'
    END"""
    outcome_columns = {
        side: f"{lens}_outcome"
        for side, lens in UNDATED_SIDES.items()
        if side in panel.columns
    }
    run_aggregates = panel.groupBy(*RUN_KEY).agg(
        *named_columns(**gaps, **{side: f"bool_or({side})" for side in outcome_columns})
    )
    outcomes = {
        outcome: outcome_with_date_check_expr(outcome, side)
        for side, outcome in outcome_columns.items()
    }
    reported_gaps = {
        name: only_if("has_mom AND has_yoy", f"ifnull({name}, 0)") for name in gaps
    }
    passthrough_columns = [column for column in runs.columns if column not in outcomes]
    return runs.join(run_aggregates, list(RUN_KEY), "left").select(
        *passthrough_columns, *named_columns(anchor=status, **reported_gaps, **outcomes)
    )


def with_verdict(runs: DataFrame) -> DataFrame:
    """Add each run's ``verdict``: ``ready`` or the first failed check. Load failures also report the file and error.

    The runs must include their ``anchor`` status and their files' statements and load outcomes.
    """

    def first_failure_expr(field: str) -> str:
        return f"CASE WHEN mom_outcome != 'loaded' THEN mom_{field} WHEN yoy_outcome != 'loaded' THEN yoy_{field} END"

    verdict = f"""CASE
        WHEN failed_file IS NOT NULL THEN 'load_failed'
        WHEN anchor = 'mismatch' THEN 'anchor_mismatch'
        WHEN NOT {has_headline_expr("current")} THEN 'channel_missing'
        ELSE 'ready'
    END"""
    verdict_columns = named_columns(
        failed_file=first_failure_expr("file"),
        load_outcome=first_failure_expr("outcome"),
        verdict=verdict,
    )
    return with_side_statements(runs).select(*runs.columns, *verdict_columns)
