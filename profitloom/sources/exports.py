"""Flat exports of a package table across all shops and months, as an alternative to one directory per package."""

from pyspark.sql import DataFrame

# Use RFC 4180 quoting and preserve whitespace. By default, Spark trims values and escapes with backslashes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new CSV dataset with a header and empty fields for nulls, then read it back."""
    df.write.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(path)
    reader = df.sparkSession.read.schema(df.schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    # Empty fields are read as null. SKUs are never null, so restore the original empty string.
    return reader.csv(path).fillna("", "sku")


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write a new JSON Lines dataset, then read it back."""
    df.write.json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")
