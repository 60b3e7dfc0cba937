"""SQL expressions for parsing spreadsheet cell text."""

from profitloom.functions.sql import sql_literal

AMOUNT_TYPE = "DECIMAL(18, 6)"

_WHITESPACE = " \t\r\n"
_PLAIN_NUMBER_PATTERN = r"^-?[0-9]{1,12}+(?:\.[0-9]{1,6}+)?+\z"
_ANY_NUMBER_PATTERN = r"^[ \t\r\n]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t\r\n]*+\z"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return f"btrim({text}, {sql_literal(_WHITESPACE)})"


def is_not_blank(text: str) -> str:
    """Check whether the text contains a non-whitespace character. Never returns null."""
    return f"coalesce({text} RLIKE {sql_literal(f'[^{_WHITESPACE}]')}, false)"


def number(text: str) -> str:
    """Parse the text as a decimal, rounded half-even to six places. Return null for invalid input.

    Accepts only ASCII digits with an optional sign and exponent, and a magnitude below 10^12. Rejects thousands
    separators, currency symbols, accounting parentheses and ``NaN``. Nearly all cells take the first branch, a fast
    path that needs no rounding.
    """
    return f"""CASE
        WHEN {text} RLIKE {sql_literal(_PLAIN_NUMBER_PATTERN)} THEN CAST({text} AS {AMOUNT_TYPE})
        WHEN {text} RLIKE {sql_literal(_ANY_NUMBER_PATTERN)} THEN try_cast(
            IF(abs(double({text})) < 1e-7, 0, bround(try_cast({text} AS DECIMAL(38, 25)), 6)) AS {AMOUNT_TYPE})
    END"""


def is_number(text: str) -> str:
    """Check whether ``number`` can parse the text, skipping the decimal cast in common cases. Never returns null."""
    return f"ifnull({text} = '0' OR {text} RLIKE {sql_literal(_PLAIN_NUMBER_PATTERN)} OR {number(text)} IS NOT NULL, false)"


def number_or_zero(text: str) -> str:
    """Parse a cell for summing, defaulting to 0. Most SKUs are inactive, so zeros bypass the parser."""
    return f"IF({text} IS NULL OR {text} = '0', 0, ifnull({number(text)}, 0))"
