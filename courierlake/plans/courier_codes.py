"""Repair of courier codes in both message feeds, so that joins by courier lose no messages."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.plans.landed import Landed
from courierlake.session import new_work_dir
from courierlake.sources import feeds
from courierlake.sources.tables import stored

KEY = "ordering_key"


def plain_code(code: str) -> Column:
    """A courier code without surrounding spaces and in upper case; null if nothing is left."""
    return F.nullif(F.upper(F.trim(code)), F.lit(""))


def known_codes(*feeds_rows: DataFrame) -> DataFrame:
    """Every code that the bus itself used as an ordering key, once, as ``known``."""
    codes = feeds_rows[0].select(plain_code(KEY).alias("known"))
    for rows in feeds_rows[1:]:
        codes = codes.unionByName(rows.select(plain_code(KEY).alias("known")))
    return codes.filter("known IS NOT NULL").distinct()


def join_spread(rows: DataFrame, key: str, found: DataFrame, found_key: str) -> DataFrame:
    """Left join that deals rows without a key over all tasks instead of sending them to a single one.

    They get a text of their own as the key. It starts with a space, which no code or number does, so it finds nothing.
    """
    own = F.coalesce(F.col(key).cast("string"), F.concat(F.lit(" "), "message_id"))
    return rows.join(found, own == F.col(found_key).cast("string"), "left")


def with_right_codes(messages: DataFrame, known: DataFrame) -> DataFrame:
    """Messages with ``courier_id`` put right, the code as ``sent``, and the ``source`` of the right one.

    The sources, in this order: the code's own ``spelling``; the ordering ``key``; the one courier that other messages of
    the same ``order`` name, where messages have orders; or ``none``, which leaves the code null.
    """
    own = messages.withColumnRenamed("courier_id", "sent").withColumn("own", plain_code("sent"))
    checked = join_spread(own, "own", known, "known").drop("own").withColumn("key", plain_code(KEY))
    by_order = F.lit(None).cast("string")
    if "order_id" in messages.columns:
        named = checked.filter("order_id IS NOT NULL").groupBy("order_id").agg(
            F.min("known").alias("least"), F.max("known").alias("greatest")
        )
        one = named.filter("least = greatest").select("order_id", F.col("least").alias("by_order"))
        # Only messages without a code of their own look at their order.
        open_ones = F.when(F.coalesce("known", "key").isNull(), F.col("order_id"))
        one = one.withColumnRenamed("order_id", "named_order")
        checked = join_spread(checked.withColumn("open", open_ones), "open", one, "named_order").drop("open", "named_order")
        by_order = F.col("by_order")
    source = (
        F.when(F.col("known").isNotNull(), "spelling")
        .when(F.col("key").isNotNull(), "key")
        .when(by_order.isNotNull(), "order")
        .otherwise("none")
    )
    right = checked.withColumns({"courier_id": F.coalesce("known", "key", by_order), "source": source})
    return right.select(*messages.columns, "sent", "source")


def repair_courier_codes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store both feeds with the right courier codes and list the messages whose code changed or is missing."""
    landed = Landed(spark, root)
    target = target or new_work_dir(spark, "repaired-feeds")
    # Deliveries of a status message carry the same payload; those of a GPS message may not all be readable.
    status = feeds.decode_feed(feeds.first_delivery(landed.status_bus()), feeds.FEED_STATUS, KEY).filter("reason IS NULL")
    pings = feeds.first_delivery(feeds.decode_feed(landed.gps_bus(), feeds.FEED_GPS, KEY).filter("reason IS NULL"))
    known = stored(known_codes(landed.status_bus(), landed.gps_bus()), posixpath.join(target, "known_codes"))
    changed = []
    for feed, messages in ((feeds.FEED_STATUS, status), (feeds.FEED_GPS, pings)):
        decoded = stored(messages.drop("data", "reason"), posixpath.join(target, f"{feed}_decoded"))
        repaired = stored(with_right_codes(decoded, known), posixpath.join(target, feed))
        differs = F.col("courier_id").isNull() | ~F.col("sent").eqNullSafe(F.col("courier_id"))
        changed.append(repaired.filter(differs).select(F.lit(feed).alias("feed"), "message_id", "sent", "courier_id", "source"))
    return changed[0].unionByName(changed[1])
