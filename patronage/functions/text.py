"""Column expressions for the hand-typed text in the order and delivery tables.

A missing topping list is spelled three ways (SQL null, the text ``null`` and
the empty string).  Runner rows keep pickup time, distance and duration as
typed text; the text ``null`` marks a cancelled order and SQL null an order
not yet picked up, so the delivery status must be read before any cleaning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.sources.schemas import MISSING_TEXT

ColumnOrName = Column | str

# Pickup text must look exactly like 'YYYY-MM-DD HH:MM:SS'.
PICKUP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A decimal number: digits with an optional point and fraction.
DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
# A whole number: digits only.
WHOLE_PATTERN = r"^[0-9]+\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: ColumnOrName, sentinels: tuple[str, ...] = (MISSING_TEXT, "")) -> Column:
    """True when the text holds a real value; never null.

    The comparison is exact: ``' 7 '`` is present, ``'null'`` and ``''`` are not.
    """
    c = _col(c)
    return c.isNotNull() & ~c.isin(*sentinels)


def is_delivered(pickup_time: ColumnOrName = "pickup_time") -> Column:
    """Delivered: pickup text that is neither SQL null nor the text 'null'."""
    return present(pickup_time, (MISSING_TEXT,))


def is_cancelled(pickup_time: ColumnOrName = "pickup_time") -> Column:
    """Cancelled: pickup text exactly 'null'; never null."""
    c = _col(pickup_time)
    return c.isNotNull() & (c == F.lit(MISSING_TEXT))


def is_pending(pickup_time: ColumnOrName = "pickup_time") -> Column:
    """Pending: no pickup recorded yet (SQL null)."""
    return _col(pickup_time).isNull()


def delivery_status(pickup_time: ColumnOrName = "pickup_time") -> Column:
    """'delivered', 'cancelled' or 'pending' from the raw pickup text."""
    c = _col(pickup_time)
    return (
        F.when(c.isNull(), F.lit("pending"))
        .when(c == F.lit(MISSING_TEXT), F.lit("cancelled"))
        .otherwise(F.lit("delivered"))
    )


def parse_dirty(
    c: ColumnOrName,
    dtype: str,
    strip: str | None = None,
    pattern: str | None = None,
    strict: bool = False,
) -> Column:
    """Read typed-in text as ``dtype`` after removing every match of ``strip``.

    Outer spaces are trimmed.  With ``pattern`` the cleaned text must match it
    in full, else the value is null.  Unreadable text gives null, unless
    ``strict`` is set: then the cast raises on it instead.
    """
    s = _col(c)
    if strip is not None:
        s = F.regexp_replace(s, strip, "")
    s = F.trim(s)
    value = s.cast(dtype) if strict else s.try_cast(dtype)
    return F.when(s.rlike(pattern), value) if pattern is not None else value


def parse_pickup(pickup_time: ColumnOrName = "pickup_time") -> Column:
    """Pickup text read as wall-clock ``timestamp_ntz``; anything else is null."""
    c = _col(pickup_time)
    return F.when(c.rlike(PICKUP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_km(distance: ColumnOrName = "distance") -> Column:
    """Kilometres: drop every lower-case 'km', trim spaces, read a decimal number.

    Text that is not a plain number afterwards ('7 KM', 'null') gives null.
    """
    return parse_dirty(distance, "double", strip="km", pattern=DECIMAL_PATTERN)


def parse_minutes(duration: ColumnOrName = "duration") -> Column:
    """Minutes: drop every lower-case letter a-z, trim spaces, read a whole number.

    '45 Minutes' leaves '45 M' and gives null, as does 'null'.
    """
    return parse_dirty(duration, "bigint", strip="[a-z]", pattern=WHOLE_PATTERN)
