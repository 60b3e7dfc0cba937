"""Render chart data as SVG. Each chart is a single row with a few dozen marks, so rendering needs no shuffle."""

from pyspark.sql import DataFrame

from profitloom.functions.sql import (
    evaluate_once,
    named_columns,
    sql_literal,
    sql_literal_list,
)
from profitloom.functions.wording import join_each, render_template
from profitloom.layout import RUN_KEY

# Canvas and plot area dimensions, in pixels.
_WIDTH, _LEFT, _RIGHT, _TOP = 800, 230, 690, 16
_BAR_PITCH, _BAR_HEIGHT = 22, 16
_TREND_LEFT = 90
_TREND_RIGHT = 560
_TREND_BOTTOM = 240

_TOTAL_COLOUR, _GAIN_COLOUR, _LOSS_COLOUR = "#6b6b6b", "#0072b2", "#d55e00"
# Okabe-Ito palette, ordered so that adjacent colours are distinguishable for colour-blind readers.
_SERIES_COLOURS = ("#0072b2", "#d55e00", "#009e73", "#56b4e9", "#e69f00")

_BARS_SCHEMA = "ARRAY<STRUCT<bar_no INT, kind STRING, line STRING, delta DOUBLE, bottom DOUBLE, height DOUBLE>>"
_POINTS_SCHEMA = "ARRAY<STRUCT<series_rank INT, point_no INT, sku STRING, legend STRING, period_end STRING, profit DOUBLE>>"


def render_charts(charts: DataFrame) -> DataFrame:
    """Render each package's ``chart`` into an ``svg`` column."""
    return _render_waterfall_charts(charts.filter("chart != 'trend'")).union(
        _render_trend_charts(charts.filter("chart = 'trend'"))
    )


def _svg_document_expr(height: str, *layers: str) -> str:
    header = render_template(
        f'<svg xmlns="http://www.w3.org/2000/svg" width="{_WIDTH}" height="{{{height}}}" font-family="sans-serif" '
        'font-size="12" fill="#222"><rect width="100%" height="100%" fill="#fff"/>'
    )
    return f"concat_ws('\\n', {header}, {', '.join(layers)}, '</svg>', '')"


def _scale_to_pixel(value: str, start: int, end: int) -> str:
    """Return SQL that linearly maps a value from the ``low``..``high`` axis range to pixels ``start``..``end``."""
    return f"round({start} + {end - start} * ifnull(try_divide({value} - low, high - low), 0), 1)"


def _with_axis_range(charts: DataFrame, schema: str, values: str) -> DataFrame:
    """Parse ``marks`` from JSON and add ``low`` and ``high`` axis bounds that cover their values and zero."""
    parsed = charts.select(
        *RUN_KEY,
        "chart",
        evaluate_once(marks=f"from_json(content, {sql_literal(schema)})"),
    )
    return parsed.select(
        "*",
        *named_columns(
            low=f"least(array_min({values}), 0)",
            high=f"greatest(array_max({values}), 0)",
        ),
    )


def _render_waterfall_charts(charts: DataFrame) -> DataFrame:
    left, right = (
        _scale_to_pixel(f"{bound_fn}(m.bottom, m.bottom + m.height)", _LEFT, _RIGHT)
        for bound_fn in ("least", "greatest")
    )
    bar = render_template(
        f'<text x="{_LEFT - 10}" y="{{baseline}}" text-anchor="end">{{label:markup}}</text>'
        f'<rect x="{{left}}" y="{{top}}" width="{{width}}" height="{_BAR_HEIGHT}" rx="2" fill="{{colour}}"/>'
        '<text x="{after}" y="{baseline}">{figure}</text>',
        label="CASE m.kind WHEN 'start' THEN 'Baseline profit' WHEN 'end' THEN 'Current profit' ELSE m.line END",
        figure=f"IF(m.kind = 'step', {render_template('{m.delta:+money}')}, {render_template('{m.height:money}')})",
        colour=f"IF(m.kind != 'step', '{_TOTAL_COLOUR}', IF(m.delta < 0, '{_LOSS_COLOUR}', '{_GAIN_COLOUR}'))",
        top=f"{_TOP} + {_BAR_PITCH} * m.bar_no",
        baseline=f"{_TOP + 12} + {_BAR_PITCH} * m.bar_no",
        left=left,
        width=f"greatest(round({right} - {left}, 1), 1)",
        after=f"round({right} + 6)",
    )
    svg = _svg_document_expr(
        f"{2 * _TOP} + {_BAR_PITCH} * size(marks)", join_each("marks", "m", bar)
    )
    bar_endpoints = (
        "flatten(transform(marks, m -> array(m.bottom, m.bottom + m.height)))"
    )
    return _with_axis_range(charts, _BARS_SCHEMA, bar_endpoints).select(
        *RUN_KEY, "chart", *named_columns(svg=svg)
    )


def _render_trend_charts(charts: DataFrame) -> DataFrame:
    plot_width = _TREND_RIGHT - _TREND_LEFT
    x = f"round({_TREND_LEFT} + {plot_width} * (array_position(months, p.period_end) - 1) / greatest(size(months) - 1, 1), 1)"
    y = _scale_to_pixel("p.profit", _TREND_BOTTOM, _TOP)
    points = "filter(marks, p -> p.series_rank = s.series_rank AND p.profit IS NOT NULL AND p.period_end != '')"
    marker_template = '<circle cx="{x}" cy="{y}" r="4"><title>{p.period_end:markup}: {p.profit:money}</title></circle>'
    series = render_template(
        '<polyline points="{path}" fill="none" stroke="{colour}" stroke-width="2"/><g fill="{colour}">{dots}'
        f'<circle cx="{_TREND_RIGHT + 24}" cy="{{row}}" r="4"/></g>'
        f'<text x="{_TREND_RIGHT + 34}" y="{{row}}" dy="4">{{s.legend:markup}}</text>'
        f'<text x="{_TREND_RIGHT + 34}" y="{{row}}" dy="18" fill="#666">{{s.sku:markup}}, {{latest:money}}</text>',
        path=join_each(points, "p", render_template("{x},{y}", x=x, y=y), " "),
        dots=join_each(points, "p", render_template(marker_template, x=x, y=y), ""),
        latest=f"try_element_at({points}, -1).profit",
        colour=f"ifnull(get(array({sql_literal_list(_SERIES_COLOURS)}), s.series_rank - 1), '{_TOTAL_COLOUR}')",
        row=f"{_TOP} + 36 * (s.series_rank - 1)",
    )
    gridline = render_template(
        f'<path d="M{_TREND_LEFT} {{y}}H{_TREND_RIGHT}" stroke="#ddd"/>'
        f'<text x="{_TREND_LEFT - 10}" y="{{y}}" dy="4" text-anchor="end">{{level:money}}</text>',
        y=_scale_to_pixel("level", _TREND_BOTTOM, _TOP),
    )
    date_labels = render_template(
        f'<text x="{_TREND_LEFT}" y="{_TREND_BOTTOM + 22}">{{array_min(months):markup}}</text>'
        f'<text x="{_TREND_RIGHT}" y="{_TREND_BOTTOM + 22}" text-anchor="end">{{array_max(months):markup}}</text>'
    )
    svg = _svg_document_expr(
        str(_TREND_BOTTOM + 36),
        join_each("array_distinct(array(low, 0D, high))", "level", gridline),
        date_labels,
        join_each("filter(marks, m -> m.point_no = 1)", "s", series),
    )
    months = named_columns(
        months="sort_array(array_distinct(filter(marks.period_end, day -> day != '')))"
    )
    return (
        _with_axis_range(charts, _POINTS_SCHEMA, "marks.profit")
        .select("*", *months)
        .select(*RUN_KEY, "chart", *named_columns(svg=svg))
    )
