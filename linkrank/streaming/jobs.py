"""Structured Streaming jobs over crawler link observations.

Every job reads ``link_events`` rows as a file stream (new Parquet files in a
folder, taken in arrival order), keeps its progress in a checkpoint folder
and writes its output so that a replayed micro-batch changes nothing:

* stateful dedupe (``dropDuplicates``) and running counts keep their state in
  the checkpoint's state store, so a restart neither loses nor repeats events;
* running counts are kept as a change log: ``foreachBatch`` writes the rows a
  batch changed to ``batch=<id>``, overwriting that folder when a batch is
  replayed, and readers take the newest value per key;
* links are merged into a stored table by the ``(event_time, event_id)`` order of
  their observations, so arrival order, replays and redeliveries never change it.

``run_to_end`` drives a job with ``trigger(availableNow=True)``, which is how
the batch-style entry points consume a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.events import LATE_AFTER_SECONDS, is_valid, lateness_seconds
from linkrank.operators.events import EVENT_COLUMNS, observed_link_rows
from linkrank.sources.merged_table import MergedTable


def _late() -> F.Column:
    return F.lit(float(LATE_AFTER_SECONDS))


def event_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Link observations arriving as Parquet files under ``path``.

    A path naming a single file streams that file's folder, filtered to it.
    """
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = table.inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        folder = files[0].rstrip("/").rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", name).parquet(folder).select(*EVENT_COLUMNS)
    return reader.parquet(path).select(*EVENT_COLUMNS)


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------ change logs


def write_change(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch of changed rows; a replay of the batch overwrites the same folder."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_changes(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All change rows with their ``batch`` number (empty before the first batch)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or no finished batch in it
            raise
        return spark.createDataFrame([], f"{schema}, batch int")


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Newest value per key over a change log."""
    newest = F.max(F.struct("batch", *values)).alias("v")
    return changes.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


# ------------------------------------------------------------------ jobs


def start_dedupe(events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each ``event_id`` once, however far apart its copies arrive."""
    deduped = events.dropDuplicates(["event_id"])
    writer = deduped.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(**(trigger or {"availableNow": True})).start(out)


def start_late_events(events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Valid events that arrived more than six hours after they were seen, once each."""
    late = lateness_seconds()
    routed = (
        events.where(is_valid() & (late > _late()))
        .dropDuplicates(["event_id"])
        .select("event_id", "src_page", "dst_page", "action", late.alias("lateness_seconds"))
    )
    writer = routed.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(**(trigger or {"availableNow": True})).start(out)


HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, adds bigint, drops bigint"


def start_hourly_counts(events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Adds and drops per UTC hour of event time, events up to six hours late accepted.

    A window is written once, when the newest event time lies more than six hours past
    its end, so that no accepted event can change it any more.  Copies of one event count
    once.  :func:`close_hourly_counts` writes the windows still open when the input ends.
    """
    # a second more than the limit: an event exactly at the limit still counts
    accepted = (
        events.where(is_valid() & (lateness_seconds() <= _late()))
        .withWatermark("event_time", f"{LATE_AFTER_SECONDS + 1} seconds")
        .dropDuplicates(["event_id", "event_time"])
    )
    counts = accepted.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.when(F.col("action") == "add", 1)).alias("adds"),
        F.count(F.when(F.col("action") == "drop", 1)).alias("drops"),
    )
    rows = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "adds", "drops")
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(**(trigger or {"availableNow": True})).start(f"{out}/final")


def close_hourly_counts(spark: SparkSession, out: str, checkpoint: str) -> None:
    """Write the windows still open at the end of the input, from the stopped job's state.

    Call it once the input has ended for good: a job that goes on afterwards would write
    these windows again.
    """
    # the counts are the job's first stateful operator, counted from its output
    state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    counts = F.col("value").cast("struct<adds: bigint, drops: bigint>")
    left = state.select(F.col("key.window").alias("w"), counts.alias("n"))
    rows = left.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n.adds", "n.drops")
    rows.write.mode("overwrite").parquet(f"{out}/open_at_end")


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """All windows written so far, each once."""
    final = spark.read.schema(HOURLY_SCHEMA).parquet(f"{out}/final")
    try:
        return final.unionByName(spark.read.schema(HOURLY_SCHEMA).parquet(f"{out}/open_at_end"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return final


def start_target_counts(events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running adds, drops and net per target, state kept in the checkpoint."""
    counts = (
        events.where(is_valid())
        .dropDuplicates(["event_id"])
        .groupBy("dst_page")
        .agg(
            F.sum(F.when(F.col("action") == "add", 1).otherwise(0)).cast("long").alias("adds"),
            F.sum(F.when(F.col("action") == "drop", 1).otherwise(0)).cast("long").alias("drops"),
        )
        .withColumn("net", F.col("adds") - F.col("drops"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_change(batch, out, batch_id)

    writer = counts.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode("update")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_target_counts(spark: SparkSession, out: str) -> DataFrame:
    changes = read_changes(spark, out, "dst_page string, adds bigint, drops bigint, net bigint")
    return latest_per_key(changes, ["dst_page"], ["adds", "drops", "net"])


def start_link_upserts(events: DataFrame, table: MergedTable, trigger: dict | None = None) -> StreamingQuery:
    """Merge observations into a stored link table; those that cannot be applied go to its quarantine.

    The progress of the stream lies in the table's folder, since batch numbers belong to both.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        bad = batch.where(~is_valid()).dropDuplicates(["event_id"])
        write_change(bad, f"{table.path}/quarantine", batch_id)
        table.write(observed_link_rows(batch), batch_id)

    writer = events.writeStream.foreachBatch(sink).option("checkpointLocation", f"{table.path}/progress")
    return writer.trigger(**(trigger or {"availableNow": True})).start()
