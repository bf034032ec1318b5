"""The payload decoder against the plain-Python rules on generated payloads.

All payloads here are made up by the test generator.
"""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

import brute
from courierlake.sources import feeds

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=8),
)
values = st.one_of(scalars, st.lists(scalars, max_size=3), st.dictionaries(st.text(max_size=4), scalars, max_size=2))
keys = st.sampled_from(["order_id", "courier_id", "status", "ts", "lat", "lon", "extra"])
objects = st.dictionaries(keys, values, max_size=5).map(lambda d: json.dumps(d).encode())
payloads = st.one_of(objects, values.map(lambda v: json.dumps(v).encode()), st.binary(max_size=12))


@settings(max_examples=25, deadline=None)
@given(st.lists(payloads, min_size=1, max_size=40))
def test_decoder_agrees_with_rules(spark, batch):
    rows = [(str(i), dt.datetime(2026, 3, 2), 1, p) for i, p in enumerate(batch)]
    bus = spark.createDataFrame(rows, "message_id string, publish_time timestamp, delivery_attempt int, data binary")
    for feed in ("status", "gps"):
        got = {r.message_id: r for r in feeds.decode_feed(bus, feed).collect()}
        for i, payload in enumerate(batch):
            reason, fields = brute.decode(payload, feed)
            row = got[str(i)]
            assert row.reason == reason, (feed, payload)
            if reason is None:
                for k, v in fields.items():
                    assert row[k] == v, (feed, payload, k)
