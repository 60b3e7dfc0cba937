"""Bridges decompose a change into components. Any unexplained amount is reported as a residual, never forced to 0."""

from pyspark.sql import DataFrame

from profitloom.functions.arithmetic import (
    change_from_baseline,
    scale_down,
    scale_up,
    percent,
    rounded_percent,
    round_to_cents,
)
from profitloom.functions.sql import named_columns, only_if, sql_literal_list, record
from profitloom.layout import BRIDGE_HEADERS, RUN_KEY
from profitloom.operators.runs import LENS_FLAGS, explode_lenses
from profitloom.operators.summary import line_amount_expr, with_side_statements
from profitloom.policy import DEFAULT_POLICY, Policy

_BRIDGE_LABELS = f"array({sql_literal_list(BRIDGE_HEADERS.values())})"


def get_lens_statements(runs: DataFrame) -> DataFrame:
    """Return one row per run and lens, with the ``current`` statement and that lens's ``baseline`` statement."""
    return explode_lenses(with_side_statements(runs), baseline="{lens}")


def line_change_expr(column: str, baseline: str) -> str:
    """Return SQL for a line item's change from a baseline statement to ``current``. Missing lines count as 0."""
    return change_from_baseline(
        line_amount_expr("current", column), line_amount_expr(baseline, column)
    )


def cost_residual_expr(baseline: str) -> str:
    """Return SQL for the profit change from a baseline statement that the bridge line items do not explain."""
    line_delta = change_from_baseline("current[label]", f"{baseline}[label]")
    profit_change = f"CAST({line_change_expr('profit', baseline)} AS DECIMAL(38, 6))"
    return f"reduce({_BRIDGE_LABELS}, {profit_change}, (rest, label) -> rest - {line_delta})"


def bridge_steps_expr(baseline: str, lens: str) -> str:
    """Return SQL for an array of each line item's profit impact, rounded to cents.

    For the ``mom`` lens, each element also includes its percentage of the profit change.
    """
    line_delta = change_from_baseline("current[label]", f"{baseline}[label]")
    share = only_if(
        f"{lens} = 'mom'",
        rounded_percent(line_delta, line_change_expr("profit", baseline)),
    )
    step_struct = record(
        line="label", delta=round_to_cents(line_delta), pct_of_profit_delta=share
    )
    return f"transform({_BRIDGE_LABELS}, label -> {step_struct})"


def revenue_bridge(
    runs: DataFrame, panel: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Decompose each run's change in gross into volume, price, new SKU and lapsed SKU effects, per lens.

    For SKUs with sales in both periods, the pivot is current units valued at baseline prices. The volume effect is
    the pivot minus baseline gross, and the price effect is current gross minus the pivot.

    The pivot's integer and fractional parts are summed separately, which keeps it exact up to at least 10^26. On
    decimal overflow, both effects fall back to double precision, so one shop's values cannot fail the job.
    """
    key = [*RUN_KEY, "lens"]
    is_continuing = "active AND baseline_units > 0"
    product = "try_multiply(units * 1000000, baseline_gross)"
    divisor = "(baseline_units * 1000000)"
    pivot_cols = named_columns(
        rest=only_if(is_continuing, f"{product} % {divisor}"),
        whole=f"try_divide({product} - rest, {divisor})",
    )
    components = {
        "kept_before": only_if(is_continuing, "baseline_gross"),
        "pivot_whole": "whole",
        "pivot_fraction": f"{scale_up('rest')} / {divisor}",
        "rough_pivot": only_if(
            is_continuing,
            "double(units) * double(baseline_gross) / double(baseline_units)",
        ),
        "kept_now": only_if(is_continuing, "gross"),
        "new_effect": only_if("active AND baseline_units IS NULL", "gross"),
        "lapsed_effect": only_if("NOT active", "-baseline_gross"),
    }
    sums = (
        explode_lenses(
            panel, baseline_units="{lens}_units", baseline_gross="{lens}_gross"
        )
        .select("*", *pivot_cols)
        .groupBy(*key)
        .agg(
            *named_columns(
                **{name: f"try_sum({expr})" for name, expr in components.items()}
            ),
            *named_columns(
                overflows=f"count_if({is_continuing}) > IF(try_sum(whole) IS NULL, 0, count(whole))"
            ),
        )
    )

    def subtract_from_pivot(amount: str) -> tuple[str, str]:
        """Return SQL for the pivot minus an amount, and for the difference between their fractional parts."""
        # Repeating decimals that should sum to exactly one half are off in the last digits, so round those away first.
        fraction = scale_down(
            f"round(pivot_fraction, 3) - {scale_up(f'{amount} % 1')}", 6
        )
        exact = only_if(
            "overflows IS NOT TRUE",
            f"try_add(pivot_whole, {amount} % 1 - {amount} + {fraction})",
        )
        return f"ifnull(double({exact}), rough_pivot - double({amount}))", fraction

    (volume, volume_fraction), (pivot_minus_current, price_fraction) = (
        subtract_from_pivot("kept_before"),
        subtract_from_pivot("kept_now"),
    )
    effects = named_columns(
        total_change="kept_now - kept_before + new_effect + lapsed_effect",
        volume_effect=volume,
        price_effect=f"0D - {pivot_minus_current}",
        residual=f"kept_now % 1 - kept_before % 1 - {volume_fraction} + {price_fraction}",
        reconciles=f"abs(residual) <= {policy.tie_tolerance}",
    )
    lens_totals = (
        explode_lenses(runs.select(*RUN_KEY, *LENS_FLAGS))
        .join(sums, key, "left")
        .fillna(0, list(components))
    )
    return lens_totals.select(
        *key, "baseline_period", "new_effect", "lapsed_effect", *effects
    )


def cost_bridge(runs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Reconcile each run's change in Summary profit with the sum of its line item changes, per lens."""
    return get_lens_statements(runs).select(
        *RUN_KEY,
        "lens",
        "baseline_period",
        *named_columns(
            profit_change=line_change_expr("profit", "baseline"),
            residual=cost_residual_expr("baseline"),
            sum_of_line_deltas="profit_change - residual",
            reconciles=f"abs(residual) <= {policy.cost_bridge_tolerance}",
        ),
    )


def cost_bridge_lines(runs: DataFrame) -> DataFrame:
    """Explode the bridge steps of each run and lens into numbered rows."""
    explode_expr = f"posexplode({bridge_steps_expr('baseline', 'lens')}) AS (n, step)"
    steps = get_lens_statements(runs).selectExpr(*RUN_KEY, "lens", explode_expr)
    return steps.selectExpr(
        *RUN_KEY, "lens", "n + 1 AS line_no", "step.*"
    ).withColumnRenamed("line", "line_item")


def compute_margin_drivers(facts: DataFrame) -> DataFrame:
    """Attribute each continuing SKU's margin change to its cost and fee lines, in percentage points, per lens.

    A line's effect is the change in its share of gross, so a line that scales with sales has no effect. Profit not
    explained by the lines is reported as the ``residual`` component. Expects staged side facts with sales and gross.
    """
    cost_cols = [column for column in BRIDGE_HEADERS if column != "gross"]
    amounts = named_columns(
        amounts=f"array({', '.join(cost_cols)}, profit - {' - '.join(BRIDGE_HEADERS)})"
    )
    key = [*RUN_KEY, "sku"]
    side_facts = facts.select(*key, "side", "gross", "profit", *amounts)
    baselines = side_facts.filter("side != 'current'").toDF(
        *key, "lens", "old_gross", "old_profit", "old_amounts"
    )
    continuing_skus = side_facts.filter("side = 'current'").join(baselines, key)

    def pct_point_change_expr(current: str, baseline: str) -> str:
        scaled_current, scaled_baseline = (
            scale_up(f"100 * {amount}") for amount in (current, baseline)
        )
        return scale_down(
            f"try_subtract(try_divide({scaled_current}, gross), try_divide({scaled_baseline}, old_gross))",
            6,
        )

    components = f"arrays_zip(array({sql_literal_list([*cost_cols, 'residual'])}), amounts, old_amounts)"
    return (
        continuing_skus.select(
            "*",
            *named_columns(margin_pts=pct_point_change_expr("profit", "old_profit")),
        )
        .selectExpr("*", f"inline({components}) AS (component, amount, old_amount)")
        .filter("amount != 0 OR old_amount != 0")
        .select(
            *key,
            "lens",
            "component",
            "margin_pts",
            *named_columns(
                current_pct=percent("amount", "gross"),
                baseline_pct=percent("old_amount", "old_gross"),
                effect_pts=pct_point_change_expr("amount", "old_amount"),
            ),
        )
    )
