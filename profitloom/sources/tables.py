"""The input tables and their declared schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from profitloom.concurrency import run_concurrently
from profitloom.layout import SKU_SHEET_HEADERS
from profitloom.sources import hadoop
from profitloom.sources.sieve import Sieve, build_range_predicate
from profitloom.sources.task_size import rebind_to_session, with_small_tasks

SCHEMAS = {
    "landed_files": """file_id BIGINT, shop_id BIGINT, file_name STRING, is_file BOOLEAN, size_bytes BIGINT,
        landed_at TIMESTAMP_NTZ, sheet_names ARRAY<STRING>, note_text STRING""",
    "sheet_rows": "shop_id BIGINT, file_id BIGINT, sheet STRING, row_idx BIGINT, cells ARRAY<STRING>",
    "sku_rows": "shop_id BIGINT, file_id BIGINT, row_idx BIGINT, "
    + ", ".join(f"{column} STRING" for column in SKU_SHEET_HEADERS),
    "quality_rows": """shop_id BIGINT, file_id BIGINT, sheet STRING, period_no STRING, order_ref STRING,
        seller_sku STRING, amount STRING""",
    "run_manifest": """shop_id BIGINT, period DATE, status STRING, package_dir STRING, generated_at TIMESTAMP_NTZ,
        mom_file STRING, yoy_file STRING, schema_version STRING""",
    "run_history": """shop_id BIGINT, period_start DATE, period_end DATE, source_file STRING,
        ingested_at TIMESTAMP_NTZ, schema_version STRING""",
    "sku_period_metrics": """shop_id BIGINT, period_start DATE, period_end DATE, sku STRING, theme STRING, units INT,
        gross DECIMAL(12, 2), profit DECIMAL(12, 2), profit_margin_pct DECIMAL(12, 4), ad_cost DECIMAL(12, 2),
        row_id BIGINT""",
    "channel_period_metrics": """shop_id BIGINT, period_start DATE, period_end DATE, line_item STRING,
        amount DECIMAL(14, 2)""",
    "package_files": "shop_id BIGINT, period DATE, file_name STRING, content STRING",
    "season_calendar": "event_id BIGINT, event_name STRING, start_date DATE, end_date DATE, themes ARRAY<STRING>",
}


class Tables:
    """Lazily loaded Parquet tables at ``<folder>/<name>.parquet``. Each can be a single file or a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def exists(self, name: str) -> bool:
        """Return whether the table exists. A portfolio has no history or manifest before its first close."""
        return hadoop.exists(self.spark, self.path(name))

    def read(self, name: str, *extra_columns: str) -> DataFrame:
        """Read a table, adding any ``extra_columns`` (DDL) to its schema. SKU rows are read in small input splits."""
        schema = ", ".join([SCHEMAS[name], *extra_columns])
        if name == "sku_rows":
            return rebind_to_session(
                self.spark,
                with_small_tasks(self.spark)
                .read.schema(schema)
                .parquet(self.path(name)),
            )
        return self.spark.read.schema(schema).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source only accepts a single file through a glob. This pattern also matches a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def narrowed_to(self, files_df: DataFrame) -> "Tables":
        """Reload the tables, filtered to the workbooks whose ``file_id`` is in the staged ``files_df``.

        Range predicates on the IDs enable file skipping, and a Bloom filter drops the other rows before any cell is
        parsed. The query plan is the same for any number of workbooks.
        """
        bloom_filter, range_predicate = run_concurrently(
            self.spark,
            lambda: Sieve(files_df, ["file_id"]),
            lambda: build_range_predicate(files_df, "file_id"),
        )
        tables = Tables(self.spark, self.folder)
        for name in ("landed_files", "sheet_rows", "sku_rows", "quality_rows"):
            setattr(
                tables,
                name,
                bloom_filter.sift(tables.read(name).filter(range_predicate)),
            )
        return tables

    @cached_property
    def landed_files(self) -> DataFrame:
        """The entries in each shop's landing folder."""
        return self.read("landed_files")

    @cached_property
    def sheet_rows(self) -> DataFrame:
        """Raw worksheet rows: the entire Summary sheet, plus the title and header rows of the SKU sheet."""
        return self.read("sheet_rows")

    @cached_property
    def sku_rows(self) -> DataFrame:
        """Data rows of the SKU sheet, with every cell as a string."""
        return self.read("sku_rows")

    @cached_property
    def quality_rows(self) -> DataFrame:
        """Data rows of the four optional sheets."""
        return self.read("quality_rows")

    @cached_property
    def run_manifest(self) -> DataFrame:
        """The log of previous close runs."""
        return self.read("run_manifest")

    @cached_property
    def run_history(self) -> DataFrame:
        """One row per shop and recorded month."""
        return self.read("run_history")

    @cached_property
    def sku_period_metrics(self) -> DataFrame:
        """One row per shop, recorded month and SKU with sales."""
        return self.read("sku_period_metrics")

    @cached_property
    def channel_period_metrics(self) -> DataFrame:
        """One row per shop, recorded month and Summary label."""
        return self.read("channel_period_metrics")

    @cached_property
    def package_files(self) -> DataFrame:
        """The files of archived analysis packages."""
        return self.read("package_files")

    @cached_property
    def season_calendar(self) -> DataFrame:
        """Seasonal events that affect demand for specific themes."""
        return self.read("season_calendar")
