"""Exactly-once writes from a stream into a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from profitloom.sources.scratch import stage, temporary_stages
from profitloom.sources.store import Store


def configure_writer(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Set the checkpoint location and trigger: ``trigger_interval`` (e.g. ``"5 minutes"``) or else ``availableNow``."""
    writer = writer.option("checkpointLocation", checkpoint_path)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def apply_batches(
    stream_df: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch(df, label)`` once per micro-batch. It must commit to the store with that label.

    Spark replays the last batch after a failure, and the label shows whether that batch was already committed. Batch
    IDs are only meaningful together with their checkpoint, so the checkpoint is kept inside the store.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"stream-{batch_id}"
        with temporary_stages(store.spark):
            # Materialize replayed batches too, since computing a batch is what advances the streaming state.
            staged_df = stage(batch_df)
            if not store.has_applied(label):
                write_batch(staged_df, label)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return configure_writer(
        writer, f"{store.root}/checkpoint", trigger_interval
    ).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def upsert_aggregates(
    aggregates_df: DataFrame,
    store: Store,
    table: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a single-table store. Each micro-batch writes only the changed rows."""
    return apply_batches(
        aggregates_df,
        store,
        lambda df, label: store.replace(df, {table: df}, label),
        trigger_interval,
    )


def upsert_enriched_aggregates(
    aggregates_df: DataFrame,
    store: Store,
    table: str,
    enrich: Callable[[DataFrame], DataFrame],
    pending_condition: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation, using ``enrich`` to add columns from tables that may lag behind the stream.

    Rows that match ``pending_condition`` after enrichment are still stored, and are retried in every later micro-batch
    and on startup. If ``enrich`` determines a row's month, the row is removed from its previous partition.
    """
    join_keys = [column for column in store.key if column in aggregates_df.columns]

    def upsert_batch(updates_df: DataFrame, label: str) -> None:
        existing_df = store.read(table)
        pending_df = existing_df.filter(pending_condition).join(
            updates_df, join_keys, "left_anti"
        )
        to_enrich_df = updates_df.selectExpr("*", "true AS changed").union(
            pending_df.selectExpr(*updates_df.columns, "false")
        )
        enriched_df = stage(
            enrich(stage(to_enrich_df)).filter(f"changed OR NOT ({pending_condition})")
        )
        keys_df = enriched_df.select(*store.key)
        if store.month not in join_keys:
            keys_df = keys_df.union(
                existing_df.join(enriched_df, join_keys, "left_semi").select(*store.key)
            )
        if label or not enriched_df.isEmpty():
            store.replace(keys_df, {table: enriched_df}, label)

    if not store.read(table).filter(pending_condition).isEmpty():
        with temporary_stages(store.spark):
            upsert_batch(store.empty(table).select(*aggregates_df.columns), "")
    return apply_batches(aggregates_df, store, upsert_batch, trigger_interval)
