"""Structured Streaming jobs over the revision stream.

Revisions land as Parquet files in a folder, in arrival order. Each job reads
them with ``readStream`` and keeps its progress in a checkpoint folder, so it
can be stopped and restarted (or run as ``availableNow`` batches on a
schedule) without losing or double-applying a revision.

* :func:`start_scenario_revision_stream` keeps the latest valid revision of
  every (comparison, arm) in the state store and applies each batch's changes to a
  stored scenarios table by upsert and delete. Ordering is by edit time, so a late
  arrival never undoes a later edit. Invalid revisions go to a quarantine log.
* :func:`start_break_even_stream` also recomputes, per batch, the
  break-even of the comparisons that batch touched, and puts the new rows in place of
  the old ones in a stored break-even table.
* :func:`start_revision_activity_stream` keeps per-revision facts (edit day,
  hour, source, delay) so daily and hourly activity reports count every
  revision once in the period of its edit, however late it arrived.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from payback import schemas
from payback.operators import activity, model, revisions
from payback.streaming.keyed_table import KeyedTable
from payback.streaming.logs import append_batch, read_log, store_batch

KEY = schemas.SCENARIO_KEY

QUARANTINE = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("comparison_id", T.LongType()),
        T.StructField("scenario_id", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

BREAK_EVEN = T.StructType(
    [
        T.StructField("comparison_id", T.LongType()),
        T.StructField("month_index", T.IntegerType()),
        T.StructField("period_start_date", T.DateType()),
        T.StructField("sponsorship_minus_no", schemas.NET),
    ]
)

ACTIVITY = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("comparison_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("revised_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


#: Bytes of revision files that one batch takes. Each batch has fixed costs, and rewrites the buckets it touches.
BATCH_BYTES = 1 << 30


#: The state has a row for every revision or key, so unless the session chooses a store it lies on disk, not in the heap.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Parts of the state for each core. Every batch opens and commits each part, which costs the same however few rows it
#: holds. A stream keeps the number that it was first started with.
STATE_PARTS_PER_CORE = 2


def read_revision_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Revisions arriving as Parquet files, with the declared schema.

    A batch takes all waiting files up to ``BATCH_BYTES``, or ``files_per_trigger`` files if that is given.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(schemas.SCENARIO_REVISIONS).option(*limit).parquet(landing)


def latest_valid(revision_rows: DataFrame) -> DataFrame:
    """Latest valid revision per key: a stateful ``max`` over (edit time, id, values).

    Repeated deliveries and late arrivals leave the maximum unchanged, so
    the state needs no separate de-duplication.
    """
    tagged = revisions.with_quarantine_reason(revision_rows)
    winner = F.max(F.struct(*[F.col(c) for c in revisions.ORDER], "op", *schemas.ASSUMPTIONS)).alias("w")
    return tagged.where(F.col("reason").isNull()).groupBy(*KEY).agg(winner)


def _quarantined(revision_rows: DataFrame) -> DataFrame:
    tagged = revisions.with_quarantine_reason(revision_rows)
    return tagged.where(F.col("reason").isNotNull()).select("revision_id", "comparison_id", "scenario_id", "reason")


def _start(df: DataFrame, mode: str, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    spark = df.sparkSession
    parts = min(int(spark.conf.get(PARTITIONS)), STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism)
    wanted = {STATE_STORE: spark.conf.get(STATE_STORE, None) or ON_DISK, PARTITIONS: str(parts)}
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():  # a query keeps the settings of its start
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def scenarios_table(state: str) -> KeyedTable:
    """The scenarios as of the last batch."""
    return KeyedTable(os.path.join(state, "scenarios"), schemas.SCENARIOS, "comparison_id")


def break_even_table(state: str) -> KeyedTable:
    """The break-even of every comparison that has one, as of the last batch."""
    return KeyedTable(os.path.join(state, "break_even"), BREAK_EVEN, "comparison_id")


def _apply_winners(batch: DataFrame, batch_id: int, table: KeyedTable) -> None:
    """Replace the rows of every changed key by its latest revision's values, or by none after a delete."""
    latest = batch.select(*KEY, "w.op", *[F.col(f"w.{c}").alias(c) for c in schemas.ASSUMPTIONS])
    table.apply(latest, latest.where(F.col("op") == F.lit(revisions.UPSERT)), batch_id + 1, on=KEY)


def start_scenario_revision_stream(
    spark: SparkSession, landing: str, state: str, base: DataFrame, available_now: bool = True, files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Start the merge stream and its quarantine stream; both resume from ``state``.

    The first start creates the scenarios table from ``base``.
    """
    stream = read_revision_stream(spark, landing, files_per_trigger)
    table = scenarios_table(state)
    table.create(base)
    changes_log, quarantine_log = (os.path.join(state, name) for name in ("changes", "quarantine"))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        _apply_winners(store_batch(batch, batch_id, changes_log), batch_id, table)

    merge = _start(latest_valid(stream), "update", merge_batch, os.path.join(state, "checkpoints", "merge"), available_now)
    quarantine = _start(
        _quarantined(stream),
        "append",
        lambda batch, batch_id: append_batch(batch, batch_id, quarantine_log),
        os.path.join(state, "checkpoints", "quarantine"),
        available_now,
    )
    return [merge, quarantine]


def quarantined_revisions(spark: SparkSession, state: str) -> DataFrame:
    """Revisions the stream set aside, one row per revision."""
    return read_log(spark, os.path.join(state, "quarantine"), QUARANTINE).drop("batch_id").distinct()


def start_break_even_stream(
    spark: SparkSession,
    landing: str,
    state: str,
    base: DataFrame,
    fees: DataFrame,
    periods: DataFrame,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a break-even table current as revisions arrive.

    The first start builds it, and the scenarios table beside it, from ``base``. Each micro-batch then updates
    both for the comparisons that it touches; one that no longer leads, or no longer exists, loses its row.
    """
    scenarios, leads = scenarios_table(state), break_even_table(state)
    changes_log = os.path.join(state, "changes")
    scenarios.create(base)
    leads.create(model.break_even(model.build_wide(base, fees, periods)))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        changes = store_batch(batch, batch_id, changes_log)
        _apply_winners(changes, batch_id, scenarios)
        touched = changes.select("comparison_id").distinct()
        current = revisions.restrict(scenarios.read(spark, scenarios.touched_buckets(touched)), touched, keep=True)
        leads.apply(touched, model.break_even(model.build_wide(current, fees, periods)), batch_id + 1)

    stream = read_revision_stream(spark, landing, files_per_trigger)
    return _start(latest_valid(stream), "update", refresh, os.path.join(state, "checkpoints", "break_even"), available_now)


def start_revision_activity_stream(
    spark: SparkSession, landing: str, state: str, available_now: bool = True, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Log each revision once (repeated deliveries dropped by the state store)."""
    stream = read_revision_stream(spark, landing, files_per_trigger)
    distinct = stream.select(*ACTIVITY.fieldNames()).dropDuplicates(["revision_id"])
    log = os.path.join(state, "activity")
    return _start(
        distinct,
        "append",
        lambda batch, batch_id: append_batch(batch, batch_id, log),
        os.path.join(state, "checkpoints", "activity"),
        available_now,
    )


def _activity_rows(spark: SparkSession, state: str) -> DataFrame:
    return read_log(spark, os.path.join(state, "activity"), ACTIVITY).drop("batch_id").distinct()


def late_revision_report(spark: SparkSession, state: str) -> DataFrame:
    """Daily arrivals and late arrivals over every revision the stream has logged."""
    return activity.late_revision_report(_activity_rows(spark, state))


def revision_activity_windows(spark: SparkSession, state: str) -> DataFrame:
    """Hourly activity per source over every revision the stream has logged."""
    return activity.revision_activity_windows(_activity_rows(spark, state))
