"""Order change messages: they replay to the newest state, and each is sent once."""

import json
import os

import pytest

from courierlake.plans import order_changes
from courierlake.plans.curation import curate_orders
from courierlake.plans.table_versions import stamped_snapshots
from courierlake.sources.outbox import Outbox


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_messages_replay_to_every_snapshot(spark, data_dir, tmp_path, monkeypatch, scale):
    root, target = os.path.join(data_dir, scale), str(tmp_path)
    send, calls = Outbox.send, []

    def fails_once(self, label, payloads):
        calls.append(label)
        if len(calls) == 3:
            payloads.write.text(os.path.join(target, "runs", "unfinished"))
            raise RuntimeError("stopped")
        return send(self, label, payloads)

    monkeypatch.setattr(Outbox, "send", fails_once)
    with pytest.raises(RuntimeError, match="stopped"):
        order_changes.publish_order_changes(spark, root, target)
    got = order_changes.publish_order_changes(spark, root, target).collect()
    assert sorted(order_changes.publish_order_changes(spark, root, target).collect()) == sorted(got)
    assert len({(r.order_id, r.ts) for r in got}) == len(got)

    raw = spark.read.parquet(f"{root}/order_extracts.parquet")
    state = {}
    messages = sorted((r.ts, r.order_id, r.change, r.status, json.loads(r.payload)) for r in got)
    for snapshot in stamped_snapshots(raw):
        stamp = snapshot["stamp"].replace(" ", "T") + "Z"
        for _, order, change, status, payload in [m for m in messages if m[4]["ts"] == stamp]:
            assert (payload["order_id"], payload["change"]) == (order, change)
            assert change == ("removed" if payload["order"] is None else "changed" if order in state else "created")
            assert status == (payload["order"] or {}).get("status")
            assert state.get(order) != payload["order"]
            state[order] = payload["order"]
            if payload["order"] is None:
                del state[order]
        curated = curate_orders(raw.filter(raw.snapshot_file == snapshot["snapshot_file"])).drop("updated_at", "snapshot_file")
        want = {r.order_id: r for r in curated.collect()}
        assert set(state) == set(want)
        for order, row in want.items():
            assert [state[order][c] for c in ("customer_ref", "quantity", "status", "note")] == [
                row[c] for c in ("customer_ref", "quantity", "status", "note")
            ]
