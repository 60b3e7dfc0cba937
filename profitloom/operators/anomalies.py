"""Evaluate anomaly rules and aggregate the resulting flags for review."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.arithmetic import change_from_baseline, percent
from profitloom.functions.periods import month_index
from profitloom.functions.sql import (
    named_columns,
    only_if,
    sql_literal,
    sql_literal_list,
    record,
    explode_rows,
    case_when,
    map_literals,
)
from profitloom.functions.wording import render_template
from profitloom.layout import ITEM_KEY, LENSES, RUN_KEY
from profitloom.operators.bridges import line_change_expr
from profitloom.operators.history import with_trailing_months
from profitloom.operators.ordering import with_row_number
from profitloom.operators.rules import (
    CATEGORIES,
    LOW_VOLUME_RULE_ID,
    SEVERITIES,
    SHOP_LEVEL_SKU,
    TRAILING_RULES,
    Rule,
    build_close_rules,
)
from profitloom.operators.summary import with_side_statements
from profitloom.policy import DEFAULT_POLICY, Policy
from profitloom.skew import join_lookup


def compute_run_metrics(runs: DataFrame) -> DataFrame:
    """Compute run-level rule inputs: the materiality threshold, SKU totals, and shop changes per available lens.

    Shop profit and ad cost come from the Summary; shop gross is the total over SKUs with sales.
    """
    changes = {}
    for lens in LENSES:
        changes[f"profit_change_{lens}"] = only_if(
            f"has_{lens}", line_change_expr("profit", lens)
        )
        changes[f"ad_cost_change_{lens}"] = only_if(
            f"has_{lens}", line_change_expr("ad_cost", lens)
        )
        changes[f"gross_change_{lens}"] = only_if(
            f"has_{lens}", change_from_baseline("total_gross", f"total_{lens}_gross")
        )
    total_cols = [column for column in runs.columns if column.startswith("total_")]
    return with_side_statements(runs).select(
        *RUN_KEY, "gate", *total_cols, *named_columns(**changes)
    )


def with_shop_rows(skus: DataFrame, runs: DataFrame) -> DataFrame:
    """Append one shop-level row per run, so that all rules can be evaluated in a single pass."""
    shop_rows = runs.select(
        *RUN_KEY, *named_columns(sku=sql_literal(SHOP_LEVEL_SKU), is_shop="true")
    )
    return skus.select("*", *named_columns(is_shop="false")).unionByName(
        shop_rows, allowMissingColumns=True
    )


def _match_rules(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Explode each row into one row per matching rule and detail, adding ``rule`` and ``detail``."""
    rule_details = [
        (rule_id, detail) for rule_id, rule in rules.items() for detail in rule.details
    ]
    predicates = ", ".join(
        rules[rule_id].test.format(detail=detail) for rule_id, detail in rule_details
    )
    rule_ids, details = (sql_literal_list(column) for column in zip(*rule_details))
    has_multiple_matches = "get(sort_array(outcomes, false), 1)"
    return (
        df.select("*", *named_columns(outcomes=f"array({predicates})"))
        .selectExpr("*", "posexplode_outer(outcomes) AS (trial, met)")
        .filter("met")
        .select(
            "*",
            *named_columns(
                rule=f"elt(trial + 1, {rule_ids})", detail=f"elt(trial + 1, {details})"
            ),
        )
        .filter(f"rule != '{LOW_VOLUME_RULE_ID}' OR {has_multiple_matches}")
        .drop("outcomes", "trial", "met")
    )


def get_rule_evidence(
    df: DataFrame, rule_ids: Sequence[str], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return matches for the given rules with severity and flat evidence columns, null where not applicable."""
    all_rules = build_close_rules(policy) | TRAILING_RULES
    rules = {rule_id: all_rules[rule_id] for rule_id in rule_ids}
    evidence_names = dict.fromkeys(
        name for rule in rules.values() for name in rule.evidence
    )
    evidence_exprs = {
        name: case_when(
            "rule",
            {
                key: rule.figure(name)
                for key, rule in rules.items()
                if name in rule.evidence
            },
        )
        for name in evidence_names
    }
    severity = case_when("rule", {key: rule.severity for key, rule in rules.items()})
    return _match_rules(df, rules).select(
        *RUN_KEY,
        "rule",
        "sku",
        "detail",
        *named_columns(severity=severity, **evidence_exprs),
    )


def build_flags(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Return rule matches with their classification, a human-readable ``reason`` and an ``evidence`` map."""

    def evidence_expr(rule: Rule) -> str:
        return f"map({', '.join(f'{sql_literal(name)}, double({rule.figure(name)})' for name in rule.evidence)})"

    def reason_expr(rule: Rule) -> str:
        return render_template(
            rule.reason,
            **{name: f"evidence[{sql_literal(name)}]" for name in rule.evidence},
        )

    evidence_map = case_when(
        "rule", {key: evidence_expr(rule) for key, rule in rules.items()}
    )
    classified = _match_rules(df, rules).select(
        "*",
        *named_columns(
            kind=map_literals("rule", {key: rule.kind for key, rule in rules.items()}),
            category=map_literals(
                "rule", {key: rule.category for key, rule in rules.items()}
            ),
            direction=map_literals(
                "rule", {key: rule.direction for key, rule in rules.items()}
            ),
            severity=case_when(
                "rule", {key: rule.severity for key, rule in rules.items()}
            ),
            lenses=case_when("rule", {key: rule.lenses for key, rule in rules.items()}),
            evidence=f"map_filter({evidence_map}, (name, figure) -> figure IS NOT NULL)",
        ),
    )
    return classified.select(
        "*",
        *named_columns(
            reason=case_when(
                "rule", {key: reason_expr(rule) for key, rule in rules.items()}
            )
        ),
    )


def with_trailing_metrics(
    scored: DataFrame, sku_history: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the trailing rules' inputs: margin and ad intensity over the SKU's latest stored months before the run."""
    monthly_metrics = record(
        margin="profit_margin_pct",
        ad_pct=only_if("gross > 0", percent("-ad_cost", "gross")),
    )
    return (
        with_trailing_months(scored, sku_history, monthly_metrics, policy.trailing_rows)
        .select(
            "*",
            *named_columns(
                margins="array_compact(trail.margin)",
                ad_pcts="array_compact(trail.ad_pct)",
            ),
        )
        .select(
            *scored.columns,
            *named_columns(
                trail_rows="array_size(trail)",
                trailing_margins="array_size(margins)",
                trailing_margin_sum="reduce(margins, CAST(0 AS DECIMAL(38, 4)), (sum, margin) -> sum + margin)",
                ad_pct=percent("-ad_cost", "gross"),
                trailing_ad_pct="try_divide(reduce(ad_pcts, 0D, (sum, pct) -> sum + pct), array_size(ad_pcts))",
            ),
        )
    )


def rank_movers(movers: DataFrame) -> DataFrame:
    """Rank each run's diverging SKUs by descending divergence. Expects a staged DataFrame."""
    return with_row_number(
        movers, RUN_KEY, [F.desc("divergence"), F.asc("sku")], "mover_rank"
    )


def summarize_flags_by_sku(flags: DataFrame) -> DataFrame:
    """Aggregate flags into a review list with one row per run and flagged SKU."""
    severity_exprs = ", ".join(
        f"max({only_if(f'severity = {sql_literal(level)}', 'severity')})"
        for level in SEVERITIES
    )
    return flags.groupBy(*RUN_KEY, "sku").agg(
        *named_columns(
            flag_count="count(*)",
            high_count="count_if(severity = 'high')",
            worst_severity=f"coalesce({severity_exprs})",
            rules="array_join(sort_array(collect_set(rule)), ',')",
            categories="array_join(sort_array(collect_set(category)), ',')",
        )
    )


def count_flags_by_category(runs: DataFrame, flags: DataFrame) -> DataFrame:
    """Count flags per run and category, split by severity. Categories without flags are zero-filled."""
    key = [*RUN_KEY, "category"]
    counts = {
        "flag_count": "count(*)",
        **{f"{level}_count": f"count_if(severity = '{level}')" for level in SEVERITIES},
        "flagged_skus": "count(DISTINCT IF(is_shop, NULL, sku))",
    }
    categories = runs.selectExpr(
        *RUN_KEY, f"explode(array({sql_literal_list(CATEGORIES)})) AS category"
    )
    return categories.join(
        flags.groupBy(*key).agg(*named_columns(**counts)), key, "left"
    ).fillna(0, list(counts))


def track_flag_status(runs: DataFrame, flags: DataFrame) -> DataFrame:
    """Track each finding across a shop's consecutive runs as ``new``, ``persisting`` or ``ended``.

    A finding is identified by the rule ID's first letter and the SKU or shop; low-volume warnings are excluded. A
    month without a run does not break a streak. Each window partition has at most one row per month.
    """
    shop_window = "OVER (PARTITION BY shop_id ORDER BY period)"
    run_sequence_cols = named_columns(
        run_no=f"row_number() {shop_window}",
        run_before=f"lag(period) {shop_window}",
        run_after=f"lead(period) {shop_window}",
    )
    findings = (
        flags.filter(f"rule != '{LOW_VOLUME_RULE_ID}'")
        .groupBy(
            *RUN_KEY,
            "sku",
            "kind",
            *named_columns(
                scope="IF(is_shop, 'channel', 'sku')", pipeline_rule_id="left(rule, 1)"
            ),
        )
        .agg(*named_columns(flags="count(*)"))
    )
    finding_key = ["shop_id", "scope", "sku", "pipeline_rule_id"]
    finding_window = f"OVER (PARTITION BY {', '.join(finding_key)} ORDER BY run_no)"
    boundary_cols = named_columns(
        begins=f"lag(run_no) {finding_window} IS DISTINCT FROM run_no - 1",
        ends=f"lead(run_no) {finding_window} IS DISTINCT FROM run_no + 1",
    )
    streak_cols = named_columns(
        runs_flagged=f"run_no + 1 - max({only_if('begins', 'run_no')}) {finding_window}",
        first_period=f"max({only_if('begins', 'period')}) {finding_window}",
    )
    status = "IF(begins, 'new', 'persisting')"
    flagged_row = {
        "period": "period",
        "previous_period": "run_before",
        "status": status,
        "flag_count": "flags",
    }
    ended_row = {
        "period": "IF(ends, run_after, NULL)",
        "previous_period": "period",
        "status": "'ended'",
        "flag_count": "0L",
    }
    streaks = (
        join_lookup(findings, runs.select(*RUN_KEY, *run_sequence_cols), RUN_KEY)
        .select("*", *boundary_cols)
        .select("*", *streak_cols)
    )
    statuses = streaks.select(
        *finding_key,
        "kind",
        "runs_flagged",
        "first_period",
        explode_rows(flagged_row, ended_row),
    )
    return statuses.filter("period IS NOT NULL")


def match_calendar_events(flags: DataFrame, calendar: DataFrame) -> DataFrame:
    """Match each flagged SKU to the calendar events for its theme and month.

    Events are exploded by month and pre-aggregated, which turns a date range join into an equi-join.
    """
    start_month = "trunc(start_date, 'month')"
    end_month = "trunc(ifnull(end_date, start_date), 'month')"
    events = (
        calendar.filter(f"{start_month} <= {end_month}")
        .selectExpr("*", "explode(array_distinct(themes)) AS theme")
        .selectExpr(
            "*",
            f"explode(sequence({start_month}, {end_month}, INTERVAL 1 MONTH)) AS period",
        )
        .groupBy("theme", "period")
        .agg(
            *named_columns(
                event_count="count(*)",
                first_event="min_by(event_name, struct(start_date, event_id))",
            )
        )
    )
    flagged_skus = (
        flags.filter("NOT is_shop").select(*RUN_KEY, "sku", "theme").distinct()
    )
    return (
        join_lookup(flagged_skus, events, ["theme", "period"], "left")
        .fillna(0, "event_count")
        .select("*", *named_columns(unexplained="event_count = 0"))
    )


def find_recurring_cost_errors(cost_errors: DataFrame, runs: DataFrame) -> DataFrame:
    """Find streaks of two or more consecutive months with a data entry error in the same SKU and cost component."""
    key = [*ITEM_KEY, "component"]
    streak_id = f"{month_index('period')} - row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY period)"
    streaks = (
        cost_errors.select("*", *named_columns(spell=streak_id))
        .groupBy(*key, "spell")
        .agg(
            *named_columns(
                first_period="min(period)",
                last_period="max(period)",
                months="count(*)",
                excess_cost="sum(abs(cost) - gross)",
            )
        )
        .filter("months >= 2")
    )
    latest_runs = runs.groupBy("shop_id").agg(*named_columns(latest_run="max(period)"))
    return join_lookup(streaks, latest_runs, ["shop_id"]).select(
        "*", *named_columns(still_open="last_period = latest_run")
    )
