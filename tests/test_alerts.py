"""Alerts on messages made up for the test: raised by a timer, withdrawn by a late delivery."""

import json
import time
from datetime import datetime, timedelta, timezone

from courierlake.streaming import aggregates, alerts
from courierlake.streaming.sinks import UpsertSink

MESSAGE = "message_id string, publish_time timestamp, delivery_attempt int, ordering_key string, data binary"


def test_alert_is_raised_when_due_and_withdrawn_by_a_late_delivery(spark, tmp_path):
    aggregates.prepare_streaming(spark)
    inbox, sink = str(tmp_path / "inbox"), UpsertSink(str(tmp_path / "table"), ["order_id"])
    now = datetime.now(timezone.utc)

    def receive(*events):
        rows = [
            (str(i), now, 1, "c", json.dumps({"order_id": o, "courier_id": "c", "status": s, "ts": t.isoformat()}).encode())
            for i, (o, s, t) in enumerate(events)
        ]
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(MESSAGE).parquet(inbox)
        alerts.run_available(alerts.alert_changes(stream), sink, str(tmp_path / "checkpoint"))
        return {r.order_id for r in alerts.current_alerts(sink.read(spark)).collect()}

    old = now - timedelta(days=1)
    assert receive((2, "picked_up", old)) == {2}
    # The first run starts the workers; the time limit of the next orders passes while the test runs.
    picked_up = datetime.now(timezone.utc) - timedelta(minutes=90) + timedelta(seconds=25)
    assert receive((1, "picked_up", picked_up), (3, "picked_up", picked_up), (3, "delivered", now)) == {2}
    time.sleep(max(0.0, (picked_up + timedelta(minutes=90, seconds=1) - datetime.now(timezone.utc)).total_seconds()))
    # Only another order sends a message; order 1 is reported because its time has passed.
    assert receive((4, "cancelled", now)) == {1, 2}
    assert receive((1, "delivered", picked_up + timedelta(minutes=80))) == {2}


def test_orders_share_state_without_mixing(spark, tmp_path):
    """Two batches of many orders access the state a few times only, and each order keeps its own alert."""
    aggregates.prepare_streaming(spark)
    inbox, sink = str(tmp_path / "inbox"), UpsertSink(str(tmp_path / "table"), ["order_id"])
    old = datetime(2026, 3, 2, 8, tzinfo=timezone.utc)
    orders = [*range(-70, 70), 2**62, 2**62 + 1]

    def receive(events):
        rows = [
            (str(i), old, 1, "c", json.dumps({"order_id": o, "courier_id": "c", "status": s, "ts": t.isoformat()}).encode())
            for i, (o, s, t) in enumerate(events)
        ]
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(inbox)
        changes = alerts.alert_changes(spark.readStream.schema(MESSAGE).parquet(inbox))
        query = alerts.run_available(changes, sink, str(tmp_path / "checkpoint"))
        found = {r.order_id: r.resolved_ts for r in alerts.current_alerts(sink.read(spark)).collect()}
        return found, sum(state["numRowsTotal"] for state in query.lastProgress["stateOperators"])

    found, entries = receive([(o, "picked_up", old) for o in orders])
    assert set(found) == set(orders) and entries <= 5
    late = {o: old + timedelta(minutes=60 if o % 2 else 120) for o in orders}
    found, _ = receive([(o, "delivered", t) for o, t in late.items()])
    assert {o: t.replace(tzinfo=timezone.utc) for o, t in found.items()} == {o: late[o] for o in orders if o % 2 == 0}
