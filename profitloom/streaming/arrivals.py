"""Track which lenses (``mom`` and ``yoy``) have landed for each shop and month, and when the pair was complete."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from profitloom.functions.sql import named_columns, only_if
from profitloom.layout import LENSES, RUN_KEY
from profitloom.operators.landing import parse_file_names
from profitloom.sources.store import Store
from profitloom.streaming.sink import upsert_aggregates

_TABLE = "arrivals"
_SCHEMA = """shop_id BIGINT, period DATE, mom_files BIGINT, yoy_files BIGINT, mom_file STRING, yoy_file STRING,
    first_landed_at TIMESTAMP_NTZ, paired_at TIMESTAMP_NTZ"""


class ArrivalTracker:
    """Maintains a table at ``root`` with one row per shop and month, based only on file names.

    There is no watermark because files can land months late and must still be counted. State is one small row per run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root, RUN_KEY, {_TABLE: _SCHEMA}, month="period")

    def follow(
        self, landed_files: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start updating the table from a stream of landed files."""

        def value_for_lens(lens: str, column: str) -> str:
            return only_if(f"lens = '{lens}'", column)

        arrivals_df = (
            parse_file_names(landed_files)
            .filter("name_fault IS NULL")
            .groupBy(*RUN_KEY)
            .agg(
                *named_columns(
                    **{
                        f"{lens}_files": f"count_if(lens = '{lens}')" for lens in LENSES
                    },
                    **{
                        f"{lens}_file": f"min({value_for_lens(lens, 'file_name')})"
                        for lens in LENSES
                    },
                    **{
                        f"{lens}_at": f"min({value_for_lens(lens, 'landed_at')})"
                        for lens in LENSES
                    },
                )
            )
        )
        timestamp_columns = named_columns(
            first_landed_at="least(mom_at, yoy_at)",
            paired_at=only_if(
                "mom_files > 0 AND yoy_files > 0", "greatest(mom_at, yoy_at)"
            ),
        )
        return upsert_aggregates(
            arrivals_df.select("*", *timestamp_columns),
            self.store,
            _TABLE,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.store.read(_TABLE)
