"""Message feeds (order status, courier GPS) as delivered by a message bus.

Each bus row carries ``message_id, publish_time, delivery_attempt, ordering_key, data``.
Decoding splits rows into accepted events (typed payload fields) and rejects (raw payload
plus the first failing check). Batch and streaming jobs share these functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.functions.payload import (
    GPS_FIELDS,
    STATUS_FIELDS,
    decode_gps_frame,
    decode_status_frame,
)

BUS_COLUMNS = ("message_id", "publish_time", "delivery_attempt")
STATUS_COLUMNS = tuple(f.name for f in STATUS_FIELDS)
GPS_COLUMNS = tuple(f.name for f in GPS_FIELDS)
FEED_STATUS = "status"
FEED_GPS = "gps"


def _decoder(feed: str):
    if feed == FEED_STATUS:
        return decode_status_frame, STATUS_COLUMNS
    if feed == FEED_GPS:
        return decode_gps_frame, GPS_COLUMNS
    raise ValueError(f"unknown feed {feed!r}")


def decode_feed(bus: DataFrame, feed: str, *more: str) -> DataFrame:
    """Bus rows with the payload decoded: bus columns, ``data``, ``reason`` and the fields.

    ``reason`` is null for an accepted row, and columns named in ``more`` stay. Works on batch and streaming
    DataFrames alike.
    """
    decode, names = _decoder(feed)
    decoded = decode(bus.select(*BUS_COLUMNS, *more, "data"), "data")
    return decoded.select(*BUS_COLUMNS, *more, "data", "reason", *names)


def accepted_events(bus: DataFrame, feed: str, keep_bus_columns: bool = False) -> DataFrame:
    """Accepted rows: one per bus row, redeliveries and repeats kept, payload values unchanged."""
    _, names = _decoder(feed)
    decoded = decode_feed(bus, feed).filter(F.col("reason").isNull())
    cols = (list(BUS_COLUMNS) if keep_bus_columns else []) + list(names)
    return decoded.select(*cols)


def rejected_messages(bus: DataFrame, feed: str) -> DataFrame:
    """Rejected rows with the raw payload, byte for byte, and the first failing check."""
    return decode_feed(bus, feed).filter(F.col("reason").isNotNull()).select(
        "message_id", "publish_time", "delivery_attempt", "data", "reason"
    )


def first_delivery(df: DataFrame, key: str = "message_id") -> DataFrame:
    """One row per message: the smallest ``delivery_attempt``, then the earliest ``publish_time``.

    ``row_number() == 1`` lets Spark plan a partial group limit before the shuffle, so repeated
    deliveries are dropped map-side.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(key).orderBy(F.col("delivery_attempt").asc_nulls_last(), F.col("publish_time").asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def read_feed_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed bus feed (Parquet files in ``path``) as a streaming DataFrame.

    ``path`` may be a folder or a glob. In production the same decode runs on a Kafka source
    (``value`` as ``data``); the file source keeps tests hermetic.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def stream_glob(table_file: str) -> str:
    """A glob matching exactly one landed Parquet file, usable as a streaming file source."""
    return table_file[:-1] + "[" + table_file[-1] + "]"


def read_event_stream(spark: SparkSession, fmt: str, schema=None, **options) -> DataFrame:
    """Messages from any streaming source Spark supports (files, ``kafka``...), as bus rows.

    A Kafka record is mapped onto the bus columns: the value is the payload, the record
    timestamp the publish time, the key the ordering key and ``topic/partition/offset`` the
    message id; Kafka itself does not number redeliveries, so every record is attempt 1.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    stream = reader.load()
    if fmt != "kafka":
        return stream
    return stream.select(
        F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.lit(1).alias("delivery_attempt"),
        F.col("key").cast("string").alias("ordering_key"),
        F.col("value").alias("data"),
    )
