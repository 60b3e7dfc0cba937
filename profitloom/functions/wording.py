"""SQL expressions that format values as human-readable text."""

from string import Formatter

from profitloom.functions.sql import sql_literal

# Escape free text for use on a single line of SVG or Markdown.
_ESCAPE_MARKUP_SQL = r"regexp_replace(replace(replace({0}, '&', '&amp;'), '<', '&lt;'), r'[\x00-\x1f]+', ' ')"

_FORMAT_STYLES = {
    "": "string({0})",
    "money": "concat(IF({0} < 0, '-$', '$'), format_number(abs({0}), 2))",
    "+money": "concat(IF({0} < 0, '-$', '+$'), format_number(abs({0}), 2))",
    "pct": "concat(format_number({0}, 2), '%')",
    "+pct": "concat(IF({0} < 0, '', '+'), format_number({0}, 2), '%')",
    "+points": "concat(IF({0} < 0, '', '+'), format_number({0}, 2), ' points')",
    "share": "concat(format_number(100 * {0}, 1), '%')",
    "count": "format_number({0}, '#,##0.##')",
    "exact": "format_number({0}, '0.######')",
    "month": "date_format({0}, 'MMMM yyyy')",
    "lens": "IF({0} = 'mom', 'the month before', 'a year before')",
    "words": "regexp_replace({0}, '[^A-Za-z0-9]+', ' ')",
    "markup": _ESCAPE_MARKUP_SQL,
    "cell": f"replace({_ESCAPE_MARKUP_SQL}, '|', '&#124;')",
}


def render_template(template: str, **fields: str) -> str:
    """Build a string expression from a template such as ``"Profit fell {profit_change:money}."``.

    Each placeholder is a key in ``fields`` or a raw SQL expression, with an optional format style. Null values render
    as ``n/a``, so the result is never null.
    """
    parts = []
    for literal, field, style, _ in Formatter().parse(template):
        if literal:
            parts.append(sql_literal(literal))
        if field is not None:
            parts.append(_FORMAT_STYLES[style].format(f"({fields.get(field, field)})"))
    return f"array_join(transform(array({', '.join(parts)}), piece -> ifnull(piece, 'n/a')), '')"


def join_each(
    array: str, element_name: str, expression: str, separator: str = "\n"
) -> str:
    """Evaluate ``expression`` for each array element, bound to ``element_name``, and join the results."""
    return f"array_join(transform({array}, {element_name} -> {expression}), {sql_literal(separator)})"
