"""Payloads that look almost right, and texts that end in a line break."""

import pytest
from pyspark.sql import functions as F

from courierlake.functions import payload, time, values

# Made-up payloads for the test: text, reject reason, order_id.
STATUS = [
    ('{"order_id":1}', None, 1),
    (' {"order_id": 2} ', None, 2),
    ('{"order_id":1} junk', "not_json", None),
    ('{"order_id":1}{"order_id":2}', "not_json", None),
    ('{"order_id":1},"~end~"', "not_json", None),
    ('{"order_id":1},null', "not_json", None),
    ('{"order_id":1,"order_id":3}', None, 3),
    ("", "not_json", None),
    ("null", "not_object", None),
]
# Text, reject reason, courier, whether lat is NaN.
GPS = [
    ('{"courier_id":"x NaN y","lat":NaN}', None, "x NaN y", True),
    ('{"courier_id":" : NaN,","lat": NaN }', None, " : NaN,", True),
    ('{"courier_id":"a","lat":-NaN}', "not_json", None, None),
    ('{"courier_id":"a","lat":[NaN]}', "not_json", None, None),
    ('{"courier_id":"NaN","lat":1}', None, "NaN", False),
]


@pytest.fixture(autouse=True)
def settings(spark):
    from courierlake.session import prepare

    prepare(spark)


def test_one_json_object_and_nothing_else(spark):
    table = spark.createDataFrame([(t.encode(),) for t, *_ in STATUS], "data binary")
    got = {bytes(r.data).decode(): (r.reason, r.order_id) for r in payload.decode_status_frame(table).collect()}
    assert got == {t: (reason, order) for t, reason, order in STATUS}


def test_nan_counts_only_as_the_value_of_a_key(spark):
    table = spark.createDataFrame([(t.encode(),) for t, *_ in GPS], "data binary")
    rows = payload.decode_gps_frame(table).select("*", F.isnan("lat").alias("nan")).collect()
    for row in rows:
        _, reason, courier, nan = next(g for g in GPS if g[0] == bytes(row.data).decode())
        assert (row.reason, row.courier_id) == (reason, courier)
        assert reason is not None or row.nan == nan


def test_a_final_line_break_is_not_part_of_a_value(spark):
    row = spark.range(1).select(
        values.fill_stock(F.lit("12\n")).alias("stock"),
        time.parse_order_ts(F.lit("2026-03-01 10:00:00\n")).alias("order"),
        time.parse_event_ts(F.lit("2026-03-01T10:00:00Z\n")).alias("event"),
        time.parse_day_first_ts(F.lit("01-03-2026 10:00\n")).alias("update"),
    ).first()
    assert tuple(row) == (0, None, None, None)
