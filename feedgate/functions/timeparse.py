"""Database-style timestamp text.

Values look like ``03-JUL-26 10.15.00.000000000 AM``: day, English month
abbreviation in any case, two-digit year in the 2000s, 12-hour clock and a
nine-digit fraction. Spark's datetime patterns only accept month names in
title case and at most microsecond fractions, so the text is first brought
into a canonical shape with built-in string functions, then parsed with
``try_to_timestamp``. The result is a UTC instant truncated to microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# dd-MON-yy hh.mi.ss.fffffffff AM|PM, case-insensitive.
DB_TIMESTAMP_TEXT = (
    r"\A(\d{2})-([A-Za-z]{3})-(\d{2}) (\d{2})\.(\d{2})\.(\d{2})\.(\d{9}) ([AaPp][Mm])\z"
)


def parse_db_timestamp(col: Column | str) -> Column:
    """Timestamp of database-style text, null when the text does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    ok = c.rlike(DB_TIMESTAMP_TEXT)

    def part(i: int) -> Column:
        return F.regexp_extract(c, DB_TIMESTAMP_TEXT, i)

    month = F.initcap(F.lower(part(2)))
    frac = F.substring(part(7), 1, 6)
    hour12 = part(4).try_cast("int")
    is_pm = F.upper(part(8)) == "PM"
    valid_hour = (hour12 >= 1) & (hour12 <= 12)
    hour24 = F.when(is_pm, F.when(hour12 == 12, 12).otherwise(hour12 + 12)).otherwise(
        F.when(hour12 == 12, 0).otherwise(hour12)
    )
    canonical = F.format_string(
        "20%s-%s-%s %02d:%s:%s.%s", part(3), month, part(1), hour24, part(5), part(6), frac
    )
    parsed = F.try_to_timestamp(F.concat(canonical, F.lit(" UTC")), F.lit("yyyy-MMM-dd HH:mm:ss.SSSSSS z"))
    return F.when(ok & valid_hour, parsed)
