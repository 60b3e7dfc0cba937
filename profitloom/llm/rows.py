"""Input and output helpers shared by the operators.

An operator reads only the columns it selects, so a caller's other columns cannot collide with its internal ones.
``doc_id`` may be null or duplicated, so rows are identified by ``row_key``, a hash of the id and the text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitloom.functions.sql import evaluate_once, named_columns
from profitloom.sources.scratch import stage
from profitloom.sources.sieve import Sieve

# Non-nullable, otherwise every join on this key would push down a null check that hashes the text a second time.
HASH_KEY_SQL = "ifnull(substring(unhex(sha2({}, 256)), 1, 16), X'')"
"""SQL template that hashes a value of any length to a 16-byte join or grouping key."""

_ROW_KEY_SQL = HASH_KEY_SQL.format("concat(ifnull(string({doc_id}), ''), ':', {text})")

FIRST_ROW_SQL = "min(struct(doc_id IS NULL AS unnamed, doc_id, row_key))"
"""SQL aggregate that selects the row with the smallest id. Null ids sort last, and ``row_key`` breaks ties."""


def select_typed_columns(df: DataFrame, **types: str) -> DataFrame:
    """Select and cast the named columns, even if other columns have the same name or differ from it only in case."""
    casts = {
        name: f"CAST({_positional_name(df, name)} AS {data_type})"
        for name, data_type in types.items()
    }
    return _rename_columns_by_position(df).select(*named_columns(**casts))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``row_key``, ``doc_id`` and ``text``, replacing null text with an empty string."""
    return _rename_columns_by_position(docs).select(
        *named_columns(
            row_key=_row_key_expr(docs),
            doc_id=_doc_id_expr(docs),
            text=_text_expr(docs),
        )
    )


def filter_by_text(
    docs: DataFrame, *conditions: Callable[[Column], Column]
) -> DataFrame:
    """Return the unmodified rows whose text satisfies all conditions. Conditions receive null text as an empty string.

    Rows are staged between conditions, so a worker never holds two conditions' models in memory at once.
    """
    df = _rename_columns_by_position(docs)
    for i, condition in enumerate(conditions):
        df = (stage(df) if i else df).filter(condition(F.expr(_text_expr(docs))))
    return df.toDF(*docs.columns)


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows without a verdict, plus one row per ``row_key`` marked ``kept`` in ``verdicts``, all unmodified.

    Only rows with a verdict are shuffled. Rows that share a key are deduplicated by ordering on their other columns.
    """
    df = _rename_columns_by_position(docs)
    verdicts = stage(verdicts.select("row_key", "kept").distinct())
    other_columns = ", ".join(
        column for column in df.columns if column != _positional_name(docs, "text")
    )
    sort_key = (
        f"to_json(struct({other_columns}, {_positional_name(docs, 'text')} IS NULL))"
    )
    keyed_df = df.select("*", evaluate_once(row_key=_row_key_expr(docs)))
    verdict_filter = Sieve(verdicts, ["row_key"])
    first_row = named_columns(
        row=f"min_by(struct({', '.join(df.columns)}), {sort_key})"
    )
    deduped_df = (
        verdict_filter.sift(keyed_df)
        .groupBy("row_key")
        .agg(*first_row)
        .join(verdicts.filter("NOT kept"), "row_key", "left_anti")
    )
    return (
        verdict_filter.rest(keyed_df)
        .drop("row_key")
        .union(deduped_df.select("row.*"))
        .toDF(*docs.columns)
    )


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"_{i}" for i in range(len(df.columns))))


def _positional_name(df: DataFrame, name: str) -> str:
    if name not in df.columns:
        raise ValueError(f"Expected a column {name!r} among {df.columns}.")
    return f"_{df.columns.index(name)}"


def _doc_id_expr(docs: DataFrame) -> str:
    return f"bigint({_positional_name(docs, 'doc_id')})"


def _text_expr(docs: DataFrame) -> str:
    return f"ifnull(string({_positional_name(docs, 'text')}), '')"


def _row_key_expr(docs: DataFrame) -> str:
    return _ROW_KEY_SQL.format(doc_id=_doc_id_expr(docs), text=_text_expr(docs))
