"""Running control totals of SKU sheet rows, updated while workbooks are still being decoded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from profitloom.functions.arithmetic import TOTAL_TYPE
from profitloom.functions.sql import named_columns
from profitloom.layout import HEADLINE_AMOUNTS, WORKBOOK_MONTH_KEY
from profitloom.operators import sku_sheet
from profitloom.operators.summary import get_reported_gross
from profitloom.sources.store import Store
from profitloom.sources.tables import SCHEMAS, Tables
from profitloom.streaming.sink import upsert_enriched_aggregates, configure_writer

_TABLE = "totals"
_SCHEMA = f"""shop_id BIGINT, file_id BIGINT, period DATE, row_count BIGINT, units {TOTAL_TYPE}, gross {TOTAL_TYPE},
    profit {TOTAL_TYPE}, gross_gap {TOTAL_TYPE}"""


class ControlTotals:
    """Maintains tables at ``root`` with totals per workbook and month, and a quarantine of invalid rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = Store(
            spark,
            f"{root}/totals",
            WORKBOOK_MONTH_KEY,
            {_TABLE: _SCHEMA},
            month="period",
        )
        self.quarantine_root = f"{root}/quarantine"

    def follow(
        self, sku_rows: DataFrame, tables: Tables, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start updating both tables from a stream of SKU rows, reconciling gross against the Summary sheets.

        ``tables`` are reloaded for every micro-batch, so ``gross_gap`` is backfilled when a Summary arrives late.
        """
        totals_df = (
            sku_sheet.with_amounts(
                sku_sheet.filter_valid_rows(sku_rows), HEADLINE_AMOUNTS
            )
            .groupBy(*WORKBOOK_MONTH_KEY)
            .agg(
                *named_columns(
                    row_count="count(*)",
                    **{amount: f"sum({amount})" for amount in HEADLINE_AMOUNTS},
                )
            )
        )

        def reconcile_gross(batch_df: DataFrame) -> DataFrame:
            joined_df = batch_df.join(
                get_reported_gross(tables.narrowed_to(batch_df).sheet_rows),
                list(WORKBOOK_MONTH_KEY),
                "left",
            )
            return joined_df.select(
                "*", *named_columns(gross_gap="reported_gross - gross")
            )

        quarantine_writer = sku_sheet.filter_invalid_rows(sku_rows).writeStream.format(
            "parquet"
        )
        return [
            upsert_enriched_aggregates(
                totals_df,
                self.store,
                _TABLE,
                reconcile_gross,
                "gross_gap IS NULL",
                trigger_interval,
            ),
            configure_writer(
                quarantine_writer,
                f"{self.quarantine_root}/checkpoint",
                trigger_interval,
            ).start(f"{self.quarantine_root}/rows"),
        ]

    def read(self) -> DataFrame:
        """Read the totals as of the last committed micro-batch."""
        return self.store.read(_TABLE)

    def quarantined(self) -> DataFrame:
        """Read the rows quarantined for a missing SKU or month, each with its ``reason``."""
        return self.spark.read.schema(f"{SCHEMAS['sku_rows']}, reason STRING").parquet(
            f"{self.quarantine_root}/rows"
        )
