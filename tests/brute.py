"""Plain-Python versions of the decoding and curation rules, for comparison with the Spark jobs.

They loop over rows one at a time and are only meant for small test tables.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

ORDER_TS = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
EVENT_TS = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
DAY_FIRST = re.compile(r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$")
STAMP = re.compile(r"(\d{8}_\d{6})")


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def utc(dt: datetime | None) -> datetime | None:
    if dt is None:
        return None
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def parse_iso(text: str | None, pattern: re.Pattern) -> datetime | None:
    if text is None or not pattern.match(text):
        return None
    date_part, time_part = text[:10], text[11:]
    zone = timezone.utc
    m = re.search(r"(Z|[+-]\d{2}:\d{2})$", time_part)
    if m:
        z = m.group(1)
        time_part = time_part[: m.start()]
        if z != "Z":
            sign = 1 if z[0] == "+" else -1
            zone = timezone(sign * timedelta(hours=int(z[1:3]), minutes=int(z[4:6])))
    frac = 0
    if "." in time_part:
        time_part, f = time_part.split(".")
        frac = int((f + "000000")[:6])
    try:
        dt = datetime.strptime(f"{date_part} {time_part}", "%Y-%m-%d %H:%M:%S").replace(microsecond=frac, tzinfo=zone)
    except ValueError:
        return None
    return dt.astimezone(timezone.utc)


def parse_day_first(text: str | None) -> datetime | None:
    if text is None or not DAY_FIRST.match(text):
        return None
    try:
        return datetime.strptime(text, "%d-%m-%Y %H:%M").replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def snapshot_stamp(name: str | None) -> datetime | None:
    if name is None:
        return None
    m = STAMP.search(name.rsplit("/", 1)[-1])
    if not m:
        return None
    try:
        return datetime.strptime(m.group(1), "%Y%m%d_%H%M%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def newest_snapshot(names) -> str:
    names = set(names)
    return max(names, key=lambda n: (snapshot_stamp(n) is not None, snapshot_stamp(n) or datetime.min.replace(tzinfo=timezone.utc), n))


STATUS_KINDS = {"order_id": "integer", "courier_id": "string", "status": "string", "ts": "string"}
GPS_KINDS = {"courier_id": "string", "lat": "number", "lon": "number", "ts": "string"}


def _reject_constant(token):
    raise ValueError(token)


def decode(data: bytes, feed: str):
    """(reason, fields) of one payload, by the rules the Spark decoder implements."""
    kinds = STATUS_KINDS if feed == "status" else GPS_KINDS
    try:
        text = bytes(data).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        if feed == "gps":
            value = json.loads(text, parse_constant=lambda t: float("nan") if t == "NaN" else _reject_constant(t))
        else:
            value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "not_json", None
    if not isinstance(value, dict):
        return "not_object", None
    for key, kind in kinds.items():
        v = value.get(key)
        if v is None:
            continue
        if kind == "integer" and not (isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63):
            return "bad_type", None
        if kind == "string" and not isinstance(v, str):
            return "bad_type", None
        if kind == "number" and not (isinstance(v, (int, float)) and not isinstance(v, bool)):
            return "bad_type", None
    fields = {k: value.get(k) for k in kinds}
    if feed == "gps":
        for k in ("lat", "lon"):
            if fields[k] is not None:
                fields[k] = float(fields[k])
    return None, fields


def order_status(raw):
    t = None if raw is None else raw.strip(" ").lower()
    if t in ("delivered", "complete"):
        return "delivered"
    if t in ("cancelled", "canceled"):
        return "cancelled"
    if t in ("pending", "in progress", "processing"):
        return "pending"
    return "unknown"


def event_status(raw):
    t = None if raw is None else raw.strip(" ").lower()
    for canon, spellings in (
        ("picked_up", ("picked_up", "pickup", "collected")),
        ("delivered", ("delivered", "completed")),
        ("cancelled", ("cancelled", "canceled")),
        ("in_transit", ("in_transit", "on_the_way", "shipped")),
    ):
        if t in spellings:
            return canon
    return "unknown"


def _asc_key(v):
    # ascending, nulls last
    return (v is None, v if v is not None else 0)


def curate_orders(rows: list[dict]) -> list[dict]:
    newest = newest_snapshot(r["snapshot_file"] for r in rows)
    snap = [r for r in rows if r["snapshot_file"] == newest]
    cols = ["customer_ref", "item_id", "warehouse", "quantity", "price", "status", "order_ts", "note", "updated_at", "snapshot_file"]
    best = {}
    for r in snap:
        key = (
            (r["updated_at"] is None, -(utc(r["updated_at"]).timestamp()) if r["updated_at"] else 0),
            tuple(_asc_key(utc(r[c]) if c == "updated_at" else r[c]) for c in cols),
        )
        cur = best.get(r["order_id"])
        if cur is None or key < cur[0]:
            best[r["order_id"]] = (key, r)
    out = []
    from decimal import ROUND_HALF_UP, Decimal

    for _, r in best.values():
        if r["status"] is None or r["status"].strip(" ").lower() == "test":
            continue
        total = None
        if r["quantity"] is not None and r["price"] is not None and math.isfinite(r["price"]):
            p = Decimal(repr(r["price"])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            if abs(p) < Decimal("100000000"):
                total = p * r["quantity"]
        out.append({**r, "status": order_status(r["status"]), "order_ts": parse_iso(r["order_ts"], ORDER_TS),
                    "updated_at": utc(r["updated_at"]), "total_order_value": total})
    return out


def title(text):
    if text is None:
        return None
    return " ".join(w[:1].upper() + w[1:].lower() for w in text.strip(" ").split(" "))


def fill_stock(text):
    if text is None:
        return 0
    t = text.strip(" ")
    m = re.match(r"^([+-]?\d+)(\.0+)?$", t)
    if not m:
        return 0
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else 0


def curate_inventory(rows: list[dict]) -> list[dict]:
    newest = newest_snapshot(r["snapshot_file"] for r in rows)
    out = []
    for r in rows:
        if r["snapshot_file"] != newest:
            continue
        stock = fill_stock(r["stock_level"])
        out.append({"item_id": r["item_id"], "name": title(r["name"]), "category": title(r["category"]),
                    "warehouse": r["warehouse"], "stock_level": stock, "last_update": parse_day_first(r["last_update"]),
                    "stock_alert_flag": stock == 0})
    return out


def accepted(rows: list[dict], feed: str) -> list[dict]:
    out = []
    for r in rows:
        reason, fields = decode(r["data"], feed)
        if reason is None:
            out.append({**{k: r[k] for k in ("message_id", "publish_time", "delivery_attempt")}, **fields})
    return out


def curate_status(status_rows: list[dict], curated_orders: list[dict]) -> list[dict]:
    known = {o["order_id"] for o in curated_orders}
    return [
        {"order_id": e["order_id"], "courier_id": e["courier_id"], "status": event_status(e["status"]),
         "ts": parse_iso(e["ts"], EVENT_TS)}
        for e in accepted(status_rows, "status")
        if e["order_id"] is not None and e["order_id"] in known
    ]


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dphi, dl = p2 - p1, math.radians(lon2) - math.radians(lon1)
    a = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, a)))


def gps_messages(rows: list[dict]) -> list[dict]:
    """Accepted GPS messages, one per message id (smallest attempt, earliest publish)."""
    best = {}
    for r in accepted(rows, "gps"):
        key = (r["delivery_attempt"], utc(r["publish_time"]))
        cur = best.get(r["message_id"])
        if cur is None or key < cur[0]:
            best[r["message_id"]] = (key, r)
    return [r for _, r in best.values()]


def valid_pings(rows: list[dict]) -> list[dict]:
    out = []
    for r in gps_messages(rows):
        lat, lon = r["lat"], r["lon"]
        t = parse_iso(r["ts"], EVENT_TS)
        if lat is None or lon is None or lat != lat or lon != lon:
            continue
        if not (-90 <= lat <= 90 and -180 <= lon <= 180) or r["courier_id"] is None or t is None:
            continue
        out.append({"message_id": r["message_id"], "courier_id": r["courier_id"], "lat": lat, "lon": lon, "event_time": t})
    return out


def tracks(pings: list[dict]) -> dict:
    by = {}
    for p in pings:
        by.setdefault(p["courier_id"], []).append(p)
    for v in by.values():
        v.sort(key=lambda p: (p["event_time"], p["message_id"]))
    return by
