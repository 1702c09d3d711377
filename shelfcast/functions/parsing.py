"""Column expressions that read the text fields of the raw tables.

All raw values arrive as text.  These helpers turn them into typed values with
one rule each, so every report reads SKUs, numbers and times the same way.
They are plain Catalyst expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
# Thousands separators, decimal commas, currency signs, NaN and words fail.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# ISO-8601 date and time to the second, optional fraction, then an offset or Z.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text_key(c: Column | str) -> Column:
    """Trim a key such as a SKU; null or empty becomes null, case is kept."""
    t = F.trim(_col(c))
    return F.when(t != F.lit(""), t)


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text read as a decimal number; null when null or unreadable."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def parse_decimal_or_zero(c: Column | str) -> Column:
    """Lenient number: unreadable or missing becomes 0."""
    return F.coalesce(parse_decimal(c), F.lit(0.0))


def parse_money(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Trimmed decimal text as a fixed-point amount; null when unreadable."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a readable decimal number (never null)."""
    return F.coalesce(F.trim(_col(c)).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_wall_clock(c: Column | str) -> Column:
    """Wall-clock time written in ISO-8601 text with an offset, offset ignored.

    ``2024-01-01T23:30:00-05:00`` becomes 2024-01-01 23:30:00.  Text that is not
    a valid ISO-8601 timestamp (bad calendar dates included) becomes null.
    """
    s = _col(c)
    return F.when(s.rlike(ISO_TIMESTAMP_PATTERN),
                  F.substring(s, 1, 19).try_cast("timestamp_ntz"))


def wall_epoch_seconds(c: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00 to a wall-clock timestamp, by calendar arithmetic.

    No time zone is involved, so the value grows with the wall-clock time even
    across daylight-saving changes.
    """
    t = _col(c)
    return (F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long") * 86400
            + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t))


def event_time(c: Column | str) -> Column:
    """A wall-clock timestamp as a zoned timestamp with the same field values in UTC.

    Streaming watermarks need the zoned type; the shift is the same for every
    row, so order and distances between times are kept.
    """
    return F.timestamp_seconds(wall_epoch_seconds(c))


def file_stem(c: Column | str) -> Column:
    """File name less its last extension: ``Orchid+Vale.v2.csv`` -> ``Orchid+Vale.v2``."""
    return F.regexp_replace(_col(c), r"[.][^./]*$", "")


def is_csv_file(c: Column | str) -> Column:
    """Case-sensitive ``.csv`` suffix test, false for null names."""
    return F.coalesce(_col(c).endswith(".csv"), F.lit(False))
