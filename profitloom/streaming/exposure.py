"""Track how much of each month's gross is awaiting payout, from a stream of unsettled orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profitloom.functions.arithmetic import TOTAL_TYPE
from profitloom.functions.sql import named_columns, sql_literal, explode_rows
from profitloom.layout import UNSETTLED_SHEET, WORKBOOK_KEY
from profitloom.operators import quality
from profitloom.operators.landing import has_sheet_expr
from profitloom.operators.runs import UNDATED_SENTINEL
from profitloom.operators.summary import get_reported_gross
from profitloom.plans.landing import Landing
from profitloom.sources.store import Store
from profitloom.streaming.sink import upsert_enriched_aggregates

_TABLE = "exposure"
_MONTH_UNRESOLVED = f"about_period = {UNDATED_SENTINEL}"
_KEY = [*WORKBOOK_KEY, "period_no"]
_SCHEMA = f"""shop_id BIGINT, file_id BIGINT, period_no BIGINT, about_period DATE, row_count BIGINT, amount {TOTAL_TYPE},
    share_of_gross DOUBLE, severity STRING"""


class UnsettledExposure:
    """Maintains a table at ``root`` with unsettled order totals per valid workbook and month.

    The table is partitioned by month. Totals whose month is not yet resolved are held in a sentinel partition.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(
            spark,
            root,
            [*_KEY, "about_period"],
            {_TABLE: _SCHEMA},
            month="about_period",
        )

    def follow(
        self,
        quality_rows: DataFrame,
        landing: Landing,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start updating the table from a stream of quality rows, aggregating them before the join to workbooks.

        Workbooks are reloaded for every micro-batch, and totals stay pending until their workbook has landed.
        """
        totals_df = (
            quality.typed_rows(quality_rows.filter(f"sheet = '{UNSETTLED_SHEET}'"))
            .filter(f"period_no IN ({quality.EARLIER_MONTH}, {quality.LATER_MONTH})")
            .groupBy(*_KEY)
            .agg(*named_columns(row_count="count(*)", amount="sum(amount)"))
        )

        def add_exposure(batch_df: DataFrame) -> DataFrame:
            joined_df = batch_df.join(
                _resolve_period_numbers(landing.narrowed_to(batch_df)), _KEY, "left"
            )
            filled_df = joined_df.withColumn(
                "about_period", F.expr(f"ifnull(about_period, {UNDATED_SENTINEL})")
            )
            return quality.with_exposure(filled_df, "reported_gross", landing.policy)

        return upsert_enriched_aggregates(
            totals_df,
            self.store,
            _TABLE,
            add_exposure,
            _MONTH_UNRESOLVED,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch, excluding rows with an unresolved month."""
        return self.store.read(_TABLE).filter(f"NOT ({_MONTH_UNRESOLVED})")


def _resolve_period_numbers(landing: Landing) -> DataFrame:
    """Map period numbers to their calendar month and reported gross, for valid workbooks with unsettled orders."""
    period_mappings = [
        {"period_no": f"bigint({period_no})", "about_period": month}
        for period_no, month in quality.MONTH_OF_NUMBER.items()
    ]
    workbooks_df = landing.workbooks.filter(
        f"status = 'valid' AND {has_sheet_expr(sql_literal(UNSETTLED_SHEET))}"
    )
    gross_df = get_reported_gross(landing.tables.sheet_rows).withColumnRenamed(
        "period", "about_period"
    )
    return workbooks_df.select(*WORKBOOK_KEY, explode_rows(*period_mappings)).join(
        gross_df, [*WORKBOOK_KEY, "about_period"], "left"
    )
