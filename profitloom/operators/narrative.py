"""Render a shop's monthly Markdown report from its analysis package using fixed rules.

All figures come from the package, so the report is deterministic and contains no invented values. Missing data is
reported explicitly rather than treated as a clean result, and truncated lists state their total count.
"""

from pyspark.sql import DataFrame

from profitloom.functions.cells import trim_whitespace
from profitloom.functions.formats import replace_non_finite_numbers
from profitloom.functions.sql import (
    evaluate_once,
    named_columns,
    only_if,
    sql_literal,
    sql_literal_list,
    map_literals,
)
from profitloom.functions.wording import join_each, render_template
from profitloom.layout import LENSES, RUN_KEY
from profitloom.operators.findings import MOST_URGENT_FIRST, stacked

_MAX_LIST_ROWS = 10
_MAX_WATCHLIST_ROWS = 20

_TOTALS_SCHEMA = """STRUCT<gross DOUBLE, profit DOUBLE, units DOUBLE, profit_margin_pct DOUBLE, ad_cost DOUBLE,
    ad_pct_of_gross DOUBLE, affiliate_pct_of_gross DOUBLE, refund_rate_pct DOUBLE>"""
_CHANGES_SCHEMA = f"STRUCT<gross_pct DOUBLE, units_pct DOUBLE, margin_pts DOUBLE, baseline {_TOTALS_SCHEMA}>"
_BRIDGE_SCHEMA = "ARRAY<STRUCT<delta DOUBLE, line STRING>>"
_CHANNEL_SCHEMA = f"current {_TOTALS_SCHEMA}, mom {_CHANGES_SCHEMA}, yoy {_CHANGES_SCHEMA}, bridge_mom {_BRIDGE_SCHEMA}, bridge_yoy {_BRIDGE_SCHEMA}"

_BASELINE_LABELS = {"mom": "the month before", "yoy": "a year before"}
_PROFIT_COLUMNS = {
    "SKU": "{r.sku:cell}",
    "Name": "{r.name:cell}",
    "Profit": "{r.profit:money}",
}
# Maps each flag kind to its report section. Declines appear on the watchlist instead.
_FLAG_TOPICS = {
    "ad_efficiency": "ads",
    "profit_margin_drop": "costs",
    "high_gross_low_margin": "costs",
    "cost_setup_error": "costs",
    "below_historical_avg": "costs",
}
_COMPONENT_LABELS = {
    "sku_metrics_current": "current SKU table",
    "sku_comparisons_mom": "monthly SKU comparison",
    "sku_comparisons_yoy": "yearly SKU comparison",
    "anomaly_flags": "flag file",
    "data_quality_warnings": "warning file",
}
_SKU_TABLES = tuple(name for name in _COMPONENT_LABELS if name.startswith("sku_"))


def _join_paragraphs(*paragraphs: str) -> str:
    """Build an expression that joins the non-null paragraphs with blank lines."""
    return f"nullif(concat_ws('\\n\\n', {', '.join(paragraphs)}), '')"


def _table(caption: str, array_expr: str, columns: dict[str, str]) -> str:
    """Render an array as a Markdown table, or null if it is empty. Cell templates refer to each element as ``r``."""
    header = f"{caption}\n\n| {' | '.join(columns)} |\n|{' --- |' * len(columns)}\n"
    body = join_each(
        array_expr, "r", render_template(f"| {' | '.join(columns.values())} |")
    )
    return f"concat({sql_literal(header)}, nullif({body}, ''))"


def _render_bullets(array_expr: str, template: str, **fields: str) -> str:
    return f"nullif({join_each(array_expr, 'r', render_template('- ' + template, **fields))}, '')"


def _render_chart_link(name: str, title: str) -> str:
    return only_if(
        f"array_contains(charts, '{name}')", sql_literal(f"![{title}]({name}.svg)")
    )


def _profit_change_expr(lens: str) -> str:
    return f"channel.current.profit - channel.{lens}.baseline.profit"


def _render_verdict() -> str:
    mom_change, yoy_change = (_profit_change_expr(lens) for lens in LENSES)
    return f"""CASE
        WHEN channel.current.profit IS NULL THEN 'The package gives no profit for the month.'
        WHEN channel.current.profit < 0 THEN 'The month closed at a loss.'
        WHEN {mom_change} >= 0 AND {yoy_change} < 0 THEN 'Profit recovered on the month but still trails last year.'
        WHEN {mom_change} < 0 AND {yoy_change} >= 0 THEN 'A softer month, but profit is not behind last year.'
        WHEN ifnull({mom_change}, {yoy_change}) >= 0 THEN 'Profit held or grew on every comparison.'
        WHEN ifnull({mom_change}, {yoy_change}) < 0 THEN 'Profit fell on every comparison.'
        ELSE 'There is no baseline to compare the month with.'
    END"""


def _render_comparison(lens: str) -> str:
    text = render_template(
        f"Profit moved {{change:+money}} from {{channel.{lens}.baseline.profit:money}}, "
        f"gross {{channel.{lens}.gross_pct:+pct}}, units {{channel.{lens}.units_pct:+pct}} "
        f"and the margin {{channel.{lens}.margin_pts:+points}}.",
        change=_profit_change_expr(lens),
    )
    bridge_link = _render_chart_link(
        f"bridge_{lens}", f"From the profit of {_BASELINE_LABELS[lens]} to this month's"
    )
    return _join_paragraphs(
        f"IF(channel.{lens} IS NULL, 'The package has no such comparison.', {text})",
        bridge_link,
    )


def _append_missing_components(text: str, empty_message: str, *components: str) -> str:
    """Append a notice listing which of ``components`` are missing from the package.

    Falls back to ``empty_message`` only when ``text`` is null or empty and no component is missing.
    """
    missing = f"array_except(array({sql_literal_list(components)}), supplied)"
    missing_labels = join_each(
        missing, "c", map_literals("c", _COMPONENT_LABELS), " and no "
    )
    notice = render_template(
        "The package has no {names}, so findings may be missing here.",
        names=missing_labels,
    )
    return f"ifnull({_join_paragraphs(text, only_if(f'size({missing}) > 0', notice))}, {sql_literal(empty_message)})"


def _render_flags(topic: str) -> str:
    """Render the highest-priority flags for a topic, along with the topic's total flag count."""
    topic_flags = f"filter(flags, f -> f.topic = '{topic}')"
    intro = render_template(
        "Flags raised: {raised:count}; shown by severity and money at stake: {shown:count}.\n\n",
        raised=f"{topic}_flags",
        shown=f"size({topic_flags})",
    )
    return (
        f"concat({intro}, {_render_bullets(topic_flags, '{r.sku:cell}: {r.saw:cell}')})"
    )


def _render_summary() -> str:
    headline = render_template(
        "The shop sold {channel.current.units:count} units for {channel.current.gross:money} and kept "
        "{channel.current.profit:money}, a margin of {channel.current.profit_margin_pct:pct}. "
        "Flags: {raised:count}. Caveats: {size(disclosures):count}.",
        raised=only_if(
            "array_contains(supplied, 'anomaly_flags')", "ifnull(flag_count, 0)"
        ),
    )
    return _join_paragraphs("concat('**', verdict, '**')", headline)


def _render_snapshot() -> str:
    columns = {
        "Gross": "{r.gross:money}",
        "Profit": "{r.profit:money}",
        "Margin": "{r.profit_margin_pct:pct}",
        "Units": "{r.units:count}",
        "Ads": "{r.ad_pct_of_gross:pct}",
        "Affiliates": "{r.affiliate_pct_of_gross:pct}",
        "Refunds": "{r.refund_rate_pct:pct}",
    }
    table = _table(
        "Rates are shares of gross.", "array_compact(array(channel.current))", columns
    )
    return f"ifnull({table}, 'The package gives no totals.')"


def _render_trend() -> str:
    text = render_template(
        "Over up to {months:count} stored months, profit ended higher than it began for {risen:count} SKUs and lower "
        "for {fallen:count}."
    )
    trend_summary = (
        f"IF(months > 1, {text}, 'There is too little history to show a trend.')"
    )
    return _join_paragraphs(
        trend_summary, _render_chart_link("trend", "Monthly profit of the top SKUs")
    )


def _render_winners() -> str:
    columns = {
        "SKU": "{r.sku:cell}",
        "Theme": "{r.theme:cell}",
        "Profit change": "{r.profit_delta:+money}",
    }
    gain_tables = [
        _table(
            f"Against {baseline}:", f"filter(winners, w -> w.lens = '{lens}')", columns
        )
        for lens, baseline in _BASELINE_LABELS.items()
    ]
    text = _join_paragraphs(
        *gain_tables, _table("The most profitable:", "best", _PROFIT_COLUMNS)
    )
    return _append_missing_components(text, "No SKU gained materially.", *_SKU_TABLES)


def _render_watchlist() -> str:
    columns = _PROFIT_COLUMNS | {
        "On the month": "{r.mom_delta:+money}",
        "On the year": "{r.yoy_delta:+money}",
        "Pattern": "{r.pattern:words}",
        "Why": "{r.why}",
    }
    count_text = render_template(
        "SKUs to watch: {watched:count}; shown by largest fall or loss: {size(watch):count}."
    )
    table = _table(
        "A soft month is down only on the month; a lasting decline on the year too.",
        "watch",
        columns,
    )
    text = _join_paragraphs(only_if("watched > 0", count_text), table)
    return _append_missing_components(
        text, "No SKU fell materially or lost money.", *_SKU_TABLES, "anomaly_flags"
    )


def _render_advertising() -> str:
    text = render_template(
        "Ads cost {channel.current.ad_cost:money}, or {channel.current.ad_pct_of_gross:pct} of gross."
    )
    cost_text = (
        f"IF(channel.current.ad_cost IS NULL, 'The package gives no ad cost.', {text})"
    )
    return _join_paragraphs(
        cost_text,
        _append_missing_components(
            _render_flags("ads"), "No ad spending was flagged.", "anomaly_flags"
        ),
    )


def _render_costs() -> str:
    is_cost_increase = "b -> b.delta < 0 AND b.line NOT RLIKE 'Gross|Profit'"
    tables = [
        _table(
            f"The costs that grew most against {baseline}:",
            f"slice(sort_array(filter(channel.bridge_{lens}, {is_cost_increase})), 1, 3)",
            {"Line": "{r.line:cell}", "Effect on profit": "{r.delta:+money}"},
        )
        for lens, baseline in _BASELINE_LABELS.items()
    ]
    has_bridge = " OR ".join(
        f"array_size(channel.bridge_{lens}) > 0" for lens in LENSES
    )
    fallback_text = f"IF({has_bridge}, 'No cost line grew.', 'The package has no bridge of its cost lines.')"
    flags_text = _append_missing_components(
        _render_flags("costs"), "No margin was flagged.", "anomaly_flags"
    )
    return _join_paragraphs(
        f"ifnull({_join_paragraphs(*tables)}, {fallback_text})", flags_text
    )


def _render_caveats() -> str:
    severity = "ifnull(concat(' (', r.severity, ')'), '')"
    affects = "ifnull(concat(' It affects ', r.affects, '.'), '')"
    caveat_template = (
        "**{r.code:words}**{severity:cell}: {r.message:cell}{affects:cell}"
    )
    bullets = _render_bullets(
        "disclosures", caveat_template, severity=severity, affects=affects
    )
    return _append_missing_components(bullets, "None.", "data_quality_warnings")


def _render_action_plan() -> str:
    action_template = (
        "**[{upper(r.severity):cell}] {r.sku:cell}: {r.kind:words}.** {r.what_we_saw:cell}\n"
        "  - {r.owner_hint}: {r.do_this}\n  - {r.expected_impact}"
    )
    truncation_notice = only_if(
        "not_shown > 0",
        render_template("Further flags that are not shown: {not_shown:count}."),
    )
    return _append_missing_components(
        _join_paragraphs(
            _render_bullets("planned", action_template), truncation_notice
        ),
        "No flag calls for action.",
        "anomaly_flags",
    )


def _render_notes() -> str:
    source_text = render_template(
        "All figures are those of the analysis package (format {schema_version:cell}, generated "
        "{meta.generated_at:cell}, source {meta.source_file:cell})."
    )
    quoted_context = "replace(replace(context, '<', '&lt;'), '\\n', '\\n> ')"
    operator_note = render_template(
        "From the operator, as context and not as a cause:\n\n> {text}",
        text=quoted_context,
    )
    return _join_paragraphs(source_text, only_if("context != ''", operator_note))


def _render_sections() -> dict[str, str]:
    return {
        "Summary": _render_summary(),
        "This month": _render_snapshot(),
        "Against the month before": _render_comparison("mom"),
        "Against a year before": _render_comparison("yoy"),
        "Trend": _render_trend(),
        "Winners": _render_winners(),
        "Watchlist": _render_watchlist(),
        "Advertising": _render_advertising(),
        "Margins and costs": _render_costs(),
        "Caveats": _render_caveats(),
        "Action plan": _render_action_plan(),
        "Notes": _render_notes(),
    }


def _take_top_n(
    df: DataFrame, order_by: str, n: int, *partition_cols: str
) -> DataFrame:
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join([*RUN_KEY, *partition_cols])} ORDER BY {order_by})"
    return df.select("*", *named_columns(turn=row_number_expr)).filter(f"turn <= {n}")


def collect_report_contents(
    *,
    movers: DataFrame,
    profits: DataFrame,
    series: DataFrame,
    flags: DataFrame,
    watchlist: DataFrame,
    actions: DataFrame,
    caveats: DataFrame,
    charts: DataFrame,
) -> DataFrame:
    """Aggregate the lists and counts shown in the report into one row per package."""
    flags = flags.select("*", *named_columns(topic=map_literals("kind", _FLAG_TOPICS)))
    reasons_expr = "concat(replace(replace(reasons, ',', ', '), '_', ' '), IF(low_volume, '; low volume', '')) AS why"
    winners_df = movers.filter("list_name = 'winners' AND profit_delta > 0")
    top_flags_df = _take_top_n(
        flags.dropna(subset="topic"), MOST_URGENT_FIRST, _MAX_LIST_ROWS, "topic"
    )
    list_specs = {
        "winners": (winners_df, "list_rank, lens, sku, theme, profit_delta"),
        "best": (
            profits.filter("list_name = 'top_profit'"),
            "list_rank, sku, name, profit",
        ),
        "flags": (top_flags_df, "turn, topic, sku, saw"),
        "watch": (
            _take_top_n(
                watchlist,
                "least(profit, mom_delta, yoy_delta, -stake) NULLS LAST, sku",
                _MAX_WATCHLIST_ROWS,
            ),
            f"turn, sku, name, profit, mom_delta, yoy_delta, pattern, {reasons_expr}",
        ),
        "planned": (
            actions.filter("action_no > 0"),
            "action_no, sku, kind, severity, what_we_saw, do_this, owner_hint, expected_impact",
        ),
        "disclosures": (
            caveats,
            "source != 'package' AS derived, code, subject, severity, affects, message",
        ),
        "drawn": (charts, "chart"),
    }
    list_dfs = [
        df.select(*RUN_KEY, *named_columns(**{name: f"struct({fields})"}))
        for name, (df, fields) in list_specs.items()
    ]
    profit_change = "max_by(profit, point_no) - min_by(profit, point_no)"
    count_dfs = [
        series.groupBy(*RUN_KEY, "sku")
        .agg(*named_columns(move=profit_change, points="count(*)"))
        .drop("sku"),
        flags.selectExpr(*RUN_KEY, "topic", "true AS is_flag"),
        watchlist.selectExpr(*RUN_KEY, "true AS is_watched"),
        actions.select(*RUN_KEY, "not_shown"),
    ]
    aggregations = named_columns(
        **{name: f"sort_array(collect_list({name}))" for name in list_specs},
        **{
            f"{topic}_flags": f"count_if(topic = '{topic}')"
            for topic in _FLAG_TOPICS.values()
        },
        flag_count="count(is_flag)",
        watched="count(is_watched)",
        not_shown="max(not_shown)",
        risen="count_if(move > 0)",
        fallen="count_if(move < 0)",
        months="max(points)",
    )
    return stacked(list_dfs + count_dfs).groupBy(*RUN_KEY).agg(*aggregations)


def render_reports(inventory_df: DataFrame, contents_df: DataFrame) -> DataFrame:
    """Render one ``report`` per package in ``inventory_df`` from the output of ``collect_report_contents``."""
    parsed_cols = evaluate_once(
        channel=f"from_json({replace_non_finite_numbers('channel')}, {sql_literal(_CHANNEL_SCHEMA)})",
        meta=f"from_json({replace_non_finite_numbers('meta')}, 'source_file STRING, generated_at STRING')",
        context=trim_whitespace("context"),
    )
    summary_cols = evaluate_once(
        title=render_template("Shop {shop_id}: {period:month}"),
        verdict=_render_verdict(),
        charts="drawn.chart",
    )
    sections = [
        f"concat({sql_literal(f'## {heading}')}, '\\n\\n', {text})"
        for heading, text in _render_sections().items()
    ]
    report_expr = (
        f"concat('# ', concat_ws('\\n\\n', title, {', '.join(sections)}), '\\n')"
    )
    count_exprs = {"caveats": "size(disclosures)", "actions": "size(planned)"}
    return (
        inventory_df.select(*RUN_KEY, "schema_version", "supplied", parsed_cols)
        .join(contents_df, list(RUN_KEY))
        .select("*", summary_cols)
        .select(
            *RUN_KEY,
            "title",
            "verdict",
            "charts",
            *named_columns(**count_exprs, report=report_expr),
        )
    )
