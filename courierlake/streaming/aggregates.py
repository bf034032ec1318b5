"""Continuous aggregates, current-state tables and joins over the feed streams.

None of these use a watermark: every event counts, however late it arrives, so state is kept
for every key (RocksDB-backed state scales this beyond executor memory). Results go to
idempotent ``foreachBatch`` sinks (:mod:`courierlake.streaming.sinks`) under a checkpoint, so a
restart resumes after the last committed batch and a replayed batch overwrites itself.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.functions.status import canonical_event_status, event_precedence_rank
from courierlake.functions.text import warehouse_key
from courierlake.functions.time import parse_event_ts
from courierlake.functions.values import valid_coordinates
from courierlake.plans.feed_reports import append_partitioned_once
from courierlake.session import new_work_dir, prepare
from courierlake.sources import feeds, tables
from courierlake.streaming.ingest import feed_stream
from courierlake.streaming.sinks import SnapshotSink, UpsertSink, run_to_end

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare_streaming(spark: SparkSession) -> None:
    """Session settings of jobs that keep state."""
    prepare(spark)
    # Sessions of a busy courier are merged within each task before they meet.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    # Keyed state without a watermark grows with the keys; RocksDB keeps it off the JVM heap.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def status_event_stream(stream: DataFrame) -> DataFrame:
    """Accepted status messages, each once by message id, with ``event_ts`` readable and the
    status mapped: ``message_id, order_id, courier_id, status, event_ts``."""
    accepted = feeds.accepted_events(stream, feeds.FEED_STATUS, keep_bus_columns=True).dropDuplicates(["message_id"])
    timed = accepted.withColumn("event_ts", parse_event_ts("ts")).filter(F.col("event_ts").isNotNull())
    return timed.select("message_id", "order_id", "courier_id", canonical_event_status("status").alias("status"), "event_ts")


def valid_ping_stream(stream: DataFrame, require_courier: bool = True) -> DataFrame:
    """Accepted GPS messages, each once by message id, with valid coordinates, a courier and
    a readable time: ``message_id, courier_id, lat, lon, event_time``."""
    accepted = feeds.accepted_events(stream, feeds.FEED_GPS, keep_bus_columns=True).dropDuplicates(["message_id"])
    timed = accepted.withColumn("event_time", parse_event_ts("ts"))
    keep = valid_coordinates("lat", "lon") & F.col("event_time").isNotNull()
    if require_courier:
        keep = keep & F.col("courier_id").isNotNull()
    return timed.filter(keep).select("message_id", "courier_id", "lat", "lon", "event_time")


def _work(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_work_dir(spark, name)
    return posixpath.join(base, "table"), posixpath.join(base, "_checkpoint")


def _upsert_run(spark: SparkSession, df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    table, checkpoint = _work(spark, name)
    sink = UpsertSink(table, keys)
    run_to_end(df.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    # A restart from the same checkpoint finds no new input and changes nothing.
    run_to_end(df.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return sink.read(spark)


def status_counts_tumbling_stream(spark: SparkSession, root: str, minutes: int = 15) -> DataFrame:
    """Events per fifteen-minute event-time window and canonical status, kept up to date."""
    prepare_streaming(spark)
    events = status_event_stream(feed_stream(spark, root, tables.STATUS_FEED))
    counts = events.groupBy(F.window("event_ts", f"{minutes} minutes").alias("w"), "status").agg(
        F.count(F.lit(1)).alias("events")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "status", "events")
    return _upsert_run(spark, counts, "status_counts", ["window_start", "status"])


def gps_pings_per_minute_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each courier's valid pings per one-minute event-time window, kept up to date."""
    prepare_streaming(spark)
    pings = valid_ping_stream(feed_stream(spark, root, tables.GPS_FEED))
    counts = pings.groupBy("courier_id", F.window("event_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("pings")
    ).select("courier_id", F.col("w.start").alias("window_start"), "pings")
    return _upsert_run(spark, counts, "pings_per_minute", ["courier_id", "window_start"])


def courier_last_position_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current position of every courier: the ping with the greatest event time (ties to the
    greater message id); a late, older ping never replaces it."""
    prepare_streaming(spark)
    pings = valid_ping_stream(feed_stream(spark, root, tables.GPS_FEED))
    latest = pings.groupBy("courier_id").agg(
        F.max_by(F.struct("lat", "lon", "event_time", "message_id"), F.struct("event_time", "message_id")).alias("p")
    ).select("courier_id", "p.lat", "p.lon", "p.event_time", "p.message_id")
    return _upsert_run(spark, latest, "last_position", ["courier_id"])


def order_current_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current delivery status of every order: the event with the greatest event time; ties go
    to delivered > cancelled > in_transit > picked_up > unknown, then the smallest courier."""
    prepare_streaming(spark)
    events = status_event_stream(feed_stream(spark, root, tables.STATUS_FEED)).filter(F.col("order_id").isNotNull())
    preference = F.struct(
        (-F.unix_micros("event_ts")).alias("t"), event_precedence_rank("status").alias("r"),
        F.col("courier_id").isNull().alias("nc"), F.col("courier_id").alias("c"),
    )
    current = events.groupBy("order_id").agg(
        F.min_by(F.struct("status", "event_ts", "courier_id"), preference).alias("e")
    ).select("order_id", "e.status", "e.event_ts", "e.courier_id")
    return _upsert_run(spark, current, "order_status", ["order_id"])


def delivered_value_stream(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders and their value per warehouse and hour, kept up to date for a live sales board.

    The stream keeps the earliest delivery time of each order, so a late event moves the order to its right hour and
    repeated events change nothing. The board sums the stored orders when it is read.
    """
    from courierlake.plans.landed import Landed

    prepare_streaming(spark)
    delivered = status_event_stream(feed_stream(spark, root, tables.STATUS_FEED)).filter(
        (F.col("status") == "delivered") & F.col("order_id").isNotNull()
    )
    first = delivered.groupBy("order_id").agg(F.min("event_ts").alias("delivered_ts"))
    orders = Landed(spark, root).curated_orders().select(
        "order_id", warehouse_key("warehouse").alias("warehouse"), "total_order_value"
    )
    return _upsert_run(spark, first, "delivered_value", ["order_id"]).join(orders, "order_id").groupBy(
        F.date_trunc("hour", "delivered_ts").alias("hour_start"), "warehouse"
    ).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_order_value").cast("decimal(38,2)").alias("total_value")
    )


def delivered_ping_join_stream(spark: SparkSession, root: str, seconds: int = 120) -> DataFrame:
    """Each delivered status event joined to the same courier's valid pings within
    ``seconds`` of it, continuously from both streams (no watermark, so no pair is lost)."""
    prepare_streaming(spark)
    width_us = F.lit(seconds * 1_000_000)
    events = status_event_stream(feed_stream(spark, root, tables.STATUS_FEED)).filter(
        (F.col("status") == "delivered") & F.col("courier_id").isNotNull()
    )
    # Time is cut into buckets as wide as the join window; an event probes its own bucket and
    # both neighbours, where every ping within the window must lie. The bucket joins the
    # equi-key, so state lookups touch only a courier's pings near the event, not its history.
    event_bucket = F.floor(F.unix_micros("event_ts") / width_us)
    events = events.select(
        F.col("message_id").alias("status_message_id"), "order_id", F.col("courier_id").alias("_ec"), "event_ts",
        F.explode(F.array(event_bucket - 1, event_bucket, event_bucket + 1)).alias("_eb"),
    )
    pings = valid_ping_stream(feed_stream(spark, root, tables.GPS_FEED)).select(
        F.col("message_id").alias("gps_message_id"), "courier_id", "lat", "lon", "event_time",
        F.floor(F.unix_micros("event_time") / width_us).alias("_pb"),
    )
    cond = (F.col("_ec") == F.col("courier_id")) & (F.col("_eb") == F.col("_pb")) & F.col("event_time").between(
        F.col("event_ts") - F.expr(f"INTERVAL {seconds} SECONDS"), F.col("event_ts") + F.expr(f"INTERVAL {seconds} SECONDS")
    )
    pairs = events.join(pings, cond).select(
        "status_message_id", "order_id", "courier_id", "event_ts", "gps_message_id", "lat", "lon", "event_time"
    )
    table, checkpoint = _work(spark, "delivered_pings")
    for _ in range(2):  # the second run resumes from the checkpoint and adds nothing
        run_to_end(pairs.writeStream.outputMode("append").format("parquet").option("path", table), checkpoint)
    return spark.read.parquet(table)


def courier_sessions_stream(spark: SparkSession, root: str, gap_minutes: int = 10) -> DataFrame:
    """Courier activity sessions (gaps of at most ``gap_minutes``) maintained from the stream.

    Session windows merge as late pings arrive; Spark supports them in complete mode, so each
    batch rewrites the session table and the newest batch is the current result.
    """
    prepare_streaming(spark)
    pings = valid_ping_stream(feed_stream(spark, root, tables.GPS_FEED))
    sessions = pings.groupBy("courier_id", F.session_window("event_time", f"{gap_minutes} minutes")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("pings"),
    ).select("courier_id", "session_start", "session_end", "pings")
    table, checkpoint = _work(spark, "sessions")
    sink = SnapshotSink(table)
    for _ in range(2):  # a restart from the checkpoint resumes and changes nothing
        run_to_end(sessions.writeStream.outputMode("complete").foreachBatch(sink), checkpoint)
    return sink.read(spark)


def gps_stream_to_partitioned_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Valid pings, those without a courier included, appended from the stream to a history table
    partitioned by event date, exactly once across restarts (each batch skips message ids already there)."""
    prepare_streaming(spark)
    pings = valid_ping_stream(feed_stream(spark, root, tables.GPS_FEED), require_courier=False).withColumn(
        "event_date", F.to_date("event_time")
    )
    base = new_work_dir(spark, "gps_partitioned")
    target = target or posixpath.join(base, "pings")
    checkpoint = posixpath.join(base, "_checkpoint")

    def write(batch: DataFrame, batch_id: int) -> None:
        append_partitioned_once(batch.sparkSession, batch, target)

    for _ in range(2):  # a restart from the checkpoint adds nothing
        run_to_end(pings.writeStream.foreachBatch(write), checkpoint)
    return spark.read.parquet(target).select("message_id", "courier_id", "lat", "lon", "event_time", "event_date")


def late_events_dropped_by_watermark(spark: SparkSession, root: str, delay_minutes: int = 60,
                                     trigger_minutes: int = 15, window_minutes: int = 15) -> DataFrame:
    """Status events that a windowed count with a ``delay_minutes`` watermark would discard.

    Replays the stream's arrival order from the feed itself: a message arrives in the
    micro-batch of its publish time (a ``trigger_minutes`` processing-time trigger). The
    watermark in force for a batch is the greatest event time of all earlier batches minus the
    delay, and the stateful count drops an event once its whole window lies before that watermark. One row per
    dropped event with its window and the watermark that dropped it.
    """
    from pyspark.sql import Window

    from courierlake.plans.landed import Landed

    landed = Landed(spark, root)
    events = landed.status_messages().withColumn("event_ts", parse_event_ts("ts")).filter(F.col("event_ts").isNotNull())
    trigger_us = trigger_minutes * 60 * 1_000_000
    events = events.withColumn("_batch", F.floor(F.unix_micros("publish_time") / F.lit(trigger_us)))
    # One row per micro-batch: the running maximum over earlier batches is a tiny window.
    per_batch = events.groupBy("_batch").agg(F.max("event_ts").alias("_max_ts"))
    earlier = Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        "_batch", (F.max("_max_ts").over(earlier) - F.make_interval(mins=F.lit(delay_minutes))).alias("watermark")
    )
    windowed = events.withColumn("_window", F.window("event_ts", f"{window_minutes} minutes"))
    dropped = windowed.join(marks, on="_batch").filter(F.col("_window.end") <= F.col("watermark"))
    return dropped.select(
        "message_id", "order_id", canonical_event_status("status").alias("status"), "event_ts", "publish_time",
        F.col("_window.start").alias("window_start"), F.col("_window.end").alias("window_end"), "watermark",
    )
