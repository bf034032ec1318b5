"""Repaired courier codes on messages made up for the test."""

import json
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from courierlake.plans.courier_codes import join_spread, repair_courier_codes

BUS = "message_id string, publish_time timestamp, delivery_attempt int, ordering_key string, data binary"


def test_codes_come_from_spelling_key_or_order(spark, tmp_path):
    at = datetime(2026, 3, 2, 8)

    def message(number, key, courier, order=None, attempt=1):
        fields = {"courier_id": courier, "ts": "2026-03-02T08:00:00Z"}
        fields |= {"lat": 1.5, "lon": 2.5} if order is None else {"order_id": order or None, "status": "delivered"}
        return str(number), at, attempt, key, json.dumps(fields).encode()

    status = [
        message(1, "C1", "C1", 10), message(2, "C1", " c1 ", 10), message(3, None, "typo", 10), message(4, " ", None, 10),
        message(5, "c2", "typo", 11), message(6, None, None, 11), message(6, None, None, 11), message(7, "C2", "C2", 12),
        message(8, "C1", "C1", 12), message(9, None, "", 12), message(10, None, None, 0), message(2, "C1", " c1 ", 10, 2),
    ]
    pings = [message(1, "C3", "C3"), message(2, None, "c3"), message(3, "C1", "C9"), message(4, None, "C9"), ("5", at, 1, "C9", b"{")]
    for name, rows in (("status_feed", status), ("gps_feed", pings)):
        spark.createDataFrame(rows, BUS).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = repair_courier_codes(spark, str(tmp_path), str(tmp_path / "out"))
    # The unreadable ping still makes C9 a known code.
    assert {tuple(r) for r in got.collect()} == {
        ("status", "2", " c1 ", "C1", "spelling"), ("status", "3", "typo", "C1", "order"), ("status", "4", None, "C1", "order"),
        ("status", "5", "typo", "C2", "key"), ("status", "6", None, None, "none"), ("status", "9", "", None, "none"),
        ("status", "10", None, None, "none"), ("gps", "2", "c3", "C3", "spelling"),
    }
    assert got.count() == 8
    assert spark.read.parquet(str(tmp_path / "out" / "status")).count() == 10


def test_messages_without_a_key_are_spread_over_tasks(spark):
    rows = spark.range(4000).selectExpr("string(id) AS message_id", "if(id < 4, id, NULL) AS open")
    found = spark.createDataFrame([(1, "CR-1")], "named long, by_order string").hint("shuffle_merge")
    conf = "spark.sql.adaptive.enabled"
    before = spark.conf.get(conf)
    spark.conf.set(conf, "false")
    try:
        joined = join_spread(rows, "open", found, "named").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(conf, before)
    assert len(joined) == 4000 and [r.message_id for r in joined if r.by_order] == ["1"]
    assert max(Counter(r.task for r in joined).values()) < 1000
