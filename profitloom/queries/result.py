"""Shared query helpers for loading input tables and conforming results to an output schema."""

from collections.abc import Callable, Collection
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from profitloom.functions.sql import named_columns
from profitloom.plans.analysis import Analysis
from profitloom.plans.landing import Landing
from profitloom.sources.scratch import stage_and_clean_up
from profitloom.sources.tables import Tables


def load_landing(spark: SparkSession, data_dir: str) -> Landing:
    """Load the landed workbooks from a directory of input tables."""
    return Landing(Tables(spark, data_dir))


def build_analysis(
    spark: SparkSession,
    data_dir: str,
    amounts: Collection[str] = (),
    descriptive: Collection[str] = (),
) -> Analysis:
    """Build the analysis of all runs from a directory of input tables."""
    return Analysis.of(load_landing(spark, data_dir), amounts, descriptive)


def with_staging_cleanup(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to stage its result and delete the intermediate tables it staged."""

    @wraps(job)
    def wrapper(spark: SparkSession, data_dir: str, **options: object) -> DataFrame:
        return stage_and_clean_up(spark, lambda: job(spark, data_dir, **options))

    return wrapper


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match a DDL schema. This is where exact decimals are converted to doubles."""
    casts = {
        f.name: f"CAST(`{f.name}` AS {f.dataType.simpleString()})"
        for f in StructType.fromDDL(schema)
    }
    return df.select(*named_columns(**casts))
