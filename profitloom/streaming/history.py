"""Update the history tables as each workbook lands, without waiting for both of a month's workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from profitloom.functions.sql import named_columns
from profitloom.layout import RUN_KEY
from profitloom.operators.landing import parse_file_names
from profitloom.operators.metrics import METRIC_AMOUNTS
from profitloom.plans import history
from profitloom.plans.landing import Landing
from profitloom.sources.scratch import stage
from profitloom.sources.store import Store
from profitloom.sources.tables import Tables
from profitloom.streaming.sink import apply_batches

STREAM_SOURCE = "stream"


def start_history_stream(
    landed_files: DataFrame,
    tables: Tables,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Record each month from the preferred workbook loaded so far: ``mom`` before ``yoy``, then by file name.

    The query is stateless because the history already stores each month's source file. ``tables`` are reloaded for
    every micro-batch and must contain a workbook's rows by the time it appears in ``landed_files``.
    """

    def upsert_history(batch_df: DataFrame, label: str) -> None:
        batch_tables = tables.narrowed_to(batch_df)
        batch_tables.landed_files = batch_df
        landing = Landing(batch_tables)
        preferred_df = stage(
            _filter_preferred_workbooks(landing.load_outcomes, store.read(history.RUNS))
        )
        facts = landing.facts(
            amounts=METRIC_AMOUNTS, descriptive=["theme"], runs=preferred_df
        )
        history.record(landing, preferred_df, facts, store, STREAM_SOURCE, label=label)

    return apply_batches(
        landed_files.drop("note_text"), store, upsert_history, trigger_interval
    )


def _filter_preferred_workbooks(
    load_outcomes: DataFrame, run_history: DataFrame
) -> DataFrame:
    candidates_df = (
        load_outcomes.filter("outcome = 'loaded'")
        .groupBy(*RUN_KEY)
        .agg(*named_columns(best="min(struct(lens, file_name, file_id))"))
    )
    stream_runs_df = run_history.filter(f"recorded_by = '{STREAM_SOURCE}'")
    recorded_df = parse_file_names(
        stream_runs_df.selectExpr(
            "shop_id", "source_file AS file_name", "true AS is_file"
        )
    )
    return (
        candidates_df.select(*RUN_KEY, "best.*")
        .join(
            recorded_df.selectExpr(*RUN_KEY, "struct(lens, file_name) AS recorded"),
            list(RUN_KEY),
            "left",
        )
        .filter("recorded IS NULL OR struct(lens, file_name) < recorded")
        .select(
            *RUN_KEY,
            *named_columns(
                main_file_id="file_id",
                main_file="file_name",
                has_mom="lens = 'mom'",
                has_yoy="lens = 'yoy'",
            ),
        )
    )
