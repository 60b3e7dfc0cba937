"""Extract figures that a shop reports in the Summary sheet's free-text notes rather than as separate line items."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from profitloom.functions.cells import (
    AMOUNT_TYPE,
    is_not_blank,
    number,
    trim_whitespace,
)
from profitloom.functions.periods import (
    MONTH_RANGE_PATTERN,
    first_month_range,
    month_range_to_period,
)
from profitloom.functions.sql import (
    evaluate_once,
    named_columns,
    only_if,
    sql_literal,
    sql_literal_list,
    case_when,
    map_literals,
)
from profitloom.layout import SUMMARY_LABELS, WORKBOOK_KEY, WORKBOOK_MONTH_KEY
from profitloom.operators.summary import (
    get_header_rows,
    get_labelled_rows,
    period_columns_expr,
    parse_summary_lines,
)
from profitloom.skew import join_lookup


@dataclass(frozen=True)
class NoteFigureSpec:
    """Rules for extracting one figure from the note on a Summary line item.

    Attributes:
        beside: The line item whose note is parsed.
        is_cost: Whether to force the figure negative, since notes usually omit the sign.
        stated: Regex templates that match the figure directly. ``{amount}`` matches any number and is for phrases
            that clearly refer to money; ``{money}`` requires a dollar sign, a minus sign or a decimal part.
        remainder: Regex templates that match the line item's amount excluding the figure.
    """

    beside: str
    is_cost: bool
    stated: tuple[str, ...]
    remainder: tuple[str, ...] = ()


_MAPPED_PATTERN = r"(?:mapped|traced|attributed|assigned)"
_SKUS_PATTERN = r"(?:skus?|items?|products?)"
_ON_SKUS_PATTERN = rf"(?:{_MAPPED_PATTERN}|on {_SKUS_PATTERN})"
_OPTIONAL_VERB_PATTERN = r"(?:(?:is|are|was|were) )?"
_LABEL_SEPARATOR_PATTERN = r"(?: ?[:=] ?| (?:is|was|of) )(?:about |only )?"
_UNSETTLED_PATTERN = r"(?:unsettled|pending|outstanding)"

NOTE_FIGURE_SPECS = {
    "ad_cost_mapped": NoteFigureSpec(
        "ad_cost",
        is_cost=True,
        stated=(
            rf"{{amount}} of (?:this|that|it) {_OPTIONAL_VERB_PATTERN}{_ON_SKUS_PATTERN}",
            rf"{{money}} {_OPTIONAL_VERB_PATTERN}{_ON_SKUS_PATTERN}",
            rf"(?:^|[,;] )on (?:[0-9]+ )?{_SKUS_PATTERN}: {{money}}",
            rf"\b{_SKUS_PATTERN} share{_LABEL_SEPARATOR_PATTERN}{{amount}}",
            rf"\b{_MAPPED_PATTERN}(?: to {_SKUS_PATTERN}| ad cost| ads)?(?:{_LABEL_SEPARATOR_PATTERN}| ){{money}}",
        ),
        remainder=(
            rf"{{money}} (?:of (?:this|that|it) )?{_OPTIONAL_VERB_PATTERN}(?:still )?(?:not (?:yet )?{_ON_SKUS_PATTERN}|un{_MAPPED_PATTERN})",
            rf"\b(?:not (?:yet )?|un){_MAPPED_PATTERN}(?: to {_SKUS_PATTERN}| ad cost| ads)?(?:{_LABEL_SEPARATOR_PATTERN}| ){{money}}",
        ),
    ),
    "unsettled_referral_fee": NoteFigureSpec(
        "referral_fee",
        is_cost=True,
        stated=(
            rf"{{money}} (?:(?:in|of) fees )?{_OPTIONAL_VERB_PATTERN}(?:still )?(?:to come|{_UNSETTLED_PATTERN})(?! (?:orders?|gross|sales))",
            r"\bopen orders (?:will )?add (?:about )?{amount}",
            rf"\b{_UNSETTLED_PATTERN}(?: referral)?(?: fees?)?{_LABEL_SEPARATOR_PATTERN}{{money}}",
        ),
    ),
    "unallocated_credit": NoteFigureSpec(
        "other_expense",
        is_cost=False,
        stated=(
            r"\b(?:goodwill|credit) of {amount}",
            rf"\b(?:goodwill|credit|unallocated)(?:{_LABEL_SEPARATOR_PATTERN}| ){{money}}",
            rf"{{money}} {_OPTIONAL_VERB_PATTERN}(?:goodwill|credit|unallocated)\b(?! card)",
        ),
    ),
}

# Match standalone numbers only, excluding parts of codes or dates, percentages and counts.
_NUMBER_PATTERN = r"-?\$?-?[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?+"
_NON_AMOUNT_SUFFIX_PATTERN = rf"[\w/-]|[.,][0-9]| ?%| (?:more |open )?(?:{_SKUS_PATTERN}|orders?|units?|lines?|days?|weeks?|percent)\b"
_AMOUNT_PATTERN = rf"(?<![\w.,/#$-])({_NUMBER_PATTERN})(?!{_NON_AMOUNT_SUFFIX_PATTERN})"
_MONEY_PATTERN = rf"(?=[$-]|[0-9,]++\.[0-9]){_AMOUNT_PATTERN}"
_NOT_NEGATED_PATTERN = r"(?<!\bno )(?<!\bnot )(?<!\bnot yet )(?<!\bnever )(?<!n't )"


def extract_note_figures(sheet_rows_df: DataFrame) -> DataFrame:
    """Extract figures from each workbook's notes, in the Summary line schema plus the source ``note``.

    A note applies to the month it mentions, defaulting to the workbook's latest month. Only numbers that match a
    pattern in ``NOTE_FIGURE_SPECS`` are extracted, and notes that yield conflicting values are dropped.
    """
    note_index = f"int(array_position(transform(cells, c -> lower({trim_whitespace('c')})), 'note')) - 1"
    latest_period = f"array_max({period_columns_expr('cells')}.period)"
    headers_df = get_header_rows(sheet_rows_df).select(
        *WORKBOOK_KEY, *named_columns(latest=latest_period, note_place=note_index)
    )
    specs_by_label = {
        SUMMARY_LABELS[spec.beside]: spec for spec in NOTE_FIGURE_SPECS.values()
    }
    output_labels = {
        SUMMARY_LABELS[spec.beside]: SUMMARY_LABELS[name]
        for name, spec in NOTE_FIGURE_SPECS.items()
    }
    is_source_line = f"line_item IN ({sql_literal_list(specs_by_label)})"
    normalized_note = rf"lower(regexp_replace(regexp_replace(note, {sql_literal(MONTH_RANGE_PATTERN)}, 'then'), r'\s+', ' '))"
    parsed_cols = evaluate_once(
        period=f"ifnull({month_range_to_period('month_range')}, latest)",
        stated=case_when(
            "line_item",
            {
                label: _extract_amounts_expr(spec.stated)
                for label, spec in specs_by_label.items()
            },
        ),
        remainders=case_when(
            "line_item",
            {
                label: _extract_amounts_expr(spec.remainder)
                for label, spec in specs_by_label.items()
            },
        ),
    )
    notes_df = (
        join_lookup(
            get_labelled_rows(sheet_rows_df).filter(is_source_line),
            headers_df,
            WORKBOOK_KEY,
        )
        .select("*", *named_columns(note="get(cells, note_place)"))
        .filter(is_not_blank("note"))
        .select(
            "*",
            *named_columns(
                month_range=first_month_range("note"), prose=normalized_note
            ),
        )
        .select(*WORKBOOK_KEY, "row_idx", "line_item", "note", parsed_cols)
    )
    line_amounts_df = (
        parse_summary_lines(sheet_rows_df)
        .filter(is_source_line)
        .select(*WORKBOOK_MONTH_KEY, "line_item", "amount")
    )
    implied_amount = only_if(
        "abs(rest) <= abs(amount)", f"CAST(abs(amount) - abs(rest) AS {AMOUNT_TYPE})"
    )
    is_cost = f"line_item IN ({sql_literal_list(label for label, spec in specs_by_label.items() if spec.is_cost)})"
    candidate_amounts = f"transform(concat(stated, transform(remainders, rest -> {implied_amount})), v -> IF({is_cost}, -abs(v), v))"
    return (
        notes_df.join(line_amounts_df, [*WORKBOOK_MONTH_KEY, "line_item"], "left")
        .select("*", evaluate_once(readings=f"array_distinct({candidate_amounts})"))
        .filter(
            "period IS NOT NULL AND size(readings) = 1 AND get(readings, 0) IS NOT NULL"
        )
        .groupBy(
            *WORKBOOK_MONTH_KEY,
            *named_columns(line_item=map_literals("line_item", output_labels)),
        )
        .agg(
            *named_columns(
                amount="max_by(readings[0], row_idx)", note="max_by(note, row_idx)"
            )
        )
    )


def _extract_amounts_expr(templates: tuple[str, ...]) -> str:
    """Build an array expression of every amount that the regex templates match in the ``prose`` column."""
    patterns = [
        _NOT_NEGATED_PATTERN
        + template.replace("{amount}", _AMOUNT_PATTERN).replace(
            "{money}", _MONEY_PATTERN
        )
        for template in templates
    ]
    match_exprs = [
        f"regexp_extract_all(prose, {sql_literal(pattern)}, 1)" for pattern in patterns
    ]
    cleaned_matches = f"transform(concat({', '.join(['CAST(array() AS ARRAY<STRING>)', *match_exprs])}), t -> translate(t, '$,', ''))"
    return f"transform({cleaned_matches}, t -> {number('t')})"


def with_note_figures(statements_df: DataFrame, figures_df: DataFrame) -> DataFrame:
    """Fill missing statement amounts with figures from the notes. Existing amounts always take precedence."""
    workbook_figures_df = figures_df.groupBy(*WORKBOOK_KEY).agg(
        *named_columns(
            noted="collect_list(struct(period, (line_item, amount) AS line))"
        )
    )
    month_figures = "map_from_entries(filter(ifnull(noted, array()), figure -> figure.period = month).line)"
    merged_statement = f"map_zip_with(own, {month_figures}, (label, stated, from_note) -> ifnull(stated, from_note))"
    return statements_df.join(workbook_figures_df, list(WORKBOOK_KEY), "left").select(
        *WORKBOOK_KEY,
        *named_columns(
            statements=f"transform_values(statements, (month, own) -> {merged_statement})"
        ),
    )
