"""Numeric clean-up: order value, stock levels and coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"
# A stock level written as a whole number, possibly with a decimal point and zeros (12, 12.0, -3).
WHOLE_NUMBER_SHAPE = r"^[+-]?\d+(\.0+)?\z"
EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_decimal(price: Column | str) -> Column:
    """The price rounded half-up from its shortest decimal form to ``decimal(10,2)``;
    null when it needs more than 8 integer digits."""
    return _col(price).try_cast(PRICE_TYPE)


def order_value(quantity: Column | str, price: Column | str) -> Column:
    """``quantity * price``, the price first rounded to cents; ``decimal(21,2)`` for an int quantity."""
    return _col(quantity) * price_decimal(price)


def read_whole_number(c: Column | str) -> Column:
    """A stock level text read as an int: spaces trimmed, ``12.0`` accepted, anything else null."""
    text = F.trim(_col(c))
    whole = F.regexp_extract(text, r"^([+-]?\d+)", 1)
    return F.when(text.rlike(WHOLE_NUMBER_SHAPE), whole.try_cast("int"))


def fill_stock(c: Column | str) -> Column:
    """Stock level as an int, with unreadable or missing values taken as 0."""
    return F.coalesce(read_whole_number(c), F.lit(0))


def stock_alert(filled_stock: Column | str) -> Column:
    """True exactly when the filled stock is 0; negative stock does not raise the alert."""
    return _col(filled_stock) == F.lit(0)


def valid_coordinates(lat: Column | str, lon: Column | str) -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180], bounds included; null and NaN fail."""
    la, lo = _col(lat), _col(lon)
    ok = la.between(-90.0, 90.0) & lo.between(-180.0, 180.0) & ~F.isnan(la) & ~F.isnan(lo)
    return F.coalesce(ok, F.lit(False))


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in km on a sphere of radius 6371.0 km; null if any input is null."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Clamp rounding noise above 1; unlike least(), this keeps a null input null.
    clamped = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(clamped))
