"""Date and time expressions for complaint receipt times and export names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A receipt time as exported: MM/dd/yyyy hh:mm:ss a (12-hour clock).
RECEIVED_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):([0-5]\d):([0-5]\d) ([AaPp][Mm])\z"

# The export window's end date inside a landed file name: ..._yyyymmdd.csv
EXPORT_DATE_PATTERN = r"(\d{8})\.csv\z"


def split_datetime(col: Column | str) -> dict[str, Column]:
    """Month, day, year and time as text, split on single spaces and '/'.

    The first space-separated token gives month, day and year; the second is
    the time, so AM/PM is lost. Missing tokens are NULL; leading zeros stay.
    """
    c = F.col(col) if isinstance(col, str) else col
    tokens = F.split(c, " ")
    date_parts = F.split(F.get(tokens, 0), "/")
    return {
        "month": F.get(date_parts, 0),
        "day": F.get(date_parts, 1),
        "year": F.get(date_parts, 2),
        "time": F.get(tokens, 1),
    }


def parse_received(col: Column | str) -> Column:
    """Timestamp without time zone from 'MM/dd/yyyy hh:mm:ss a', else NULL.

    The whole text must match; AM/PM may be in any case; 12 AM is hour 0 and
    12 PM hour 12. Impossible dates such as 02/30 give NULL. Built from the
    parts, so the result does not depend on the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col

    def part(i: int) -> Column:
        return F.regexp_extract(c, RECEIVED_PATTERN, i)

    matched = c.rlike(RECEIVED_PATTERN)
    hour12 = part(4).try_cast("int")
    pm = F.upper(part(7)) == "PM"
    hour24 = F.when(pm, hour12 % 12 + 12).otherwise(hour12 % 12)
    ts = F.try_make_timestamp_ntz(
        part(3).try_cast("int"), part(1).try_cast("int"), part(2).try_cast("int"),
        hour24, part(5).try_cast("int"), part(6).try_cast("decimal(8,6)"),
    )
    return F.when(matched & hour12.between(1, 12), ts)


def export_date(source_file: Column | str) -> Column:
    """The yyyymmdd date before '.csv' in a landed export's name, as a date."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    digits = F.regexp_extract(c, EXPORT_DATE_PATTERN, 1)
    return F.try_to_date(F.when(digits != "", digits), "yyyyMMdd")
