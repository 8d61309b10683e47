"""Zone-less timestamp parsing with explicit resolution rules.

Spark's ``to_timestamp`` rejects ``2023-02-30`` and ``24:00:00``. Java's
default (smart) resolver instead moves a day past the end of the month back
to the month's last day and reads ``24:00:00`` as midnight of the next day.
Plain times are cast as they are; only the others go through these rules. The
expression is short, so it costs little where Spark repeats it in a filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.fields import _col


def parse_local_datetime(c: Column | str, sep: str = " ", smart: bool = True) -> Column:
    """``timestamp_ntz`` of ``yyyy-MM-dd<sep>HH:mm:ss`` text (exactly that shape, ASCII digits, year 1 at least), else null.

    With ``smart`` a day-of-month up to 31 is clamped to the month's last day
    and ``24:00:00`` rolls to the next day; without it both are failures.
    """
    text = _col(c)
    shape = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}" + sep + r"[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    plain = text.try_cast("timestamp_ntz")
    if not smart:
        return F.when(text.rlike(shape), plain)
    # Reached only by texts that are no plain time.
    first, day = F.concat(F.substring(text, 1, 8), F.lit("01")).try_cast("date"), F.substring(text, 9, 2).try_cast("int")
    date = F.when(day.between(1, 31), F.date_add(first, F.least(day, F.dayofmonth(F.last_day(first))) - 1))
    time = F.substring(text, 12, 8)
    midnight = date.cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    adjusted = F.when(time == "24:00:00", midnight).otherwise(F.concat(date.cast("string"), F.lit(" "), time).try_cast("timestamp_ntz"))
    return F.when(text.rlike(shape), F.coalesce(plain, adjusted))


#: English month names as dates write them, in any case.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def parse_english_date(c: Column | str) -> Column:
    """Parse ``dd-MMM-yy`` (two digits, an English month, two digits) to a date from 2000 to 2099.

    Null for any other form and for days that don't exist. Spark's own pattern takes
    a year near the present instead, and depends on the session's locale.
    """
    text = _col(c)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(F.substring(text, 4, 3)))
    iso = F.concat(F.lit("20"), F.substring(text, 8, 2), F.lit("-"), F.lpad(month.cast("string"), 2, "0"),
                   F.lit("-"), F.substring(text, 1, 2))
    return F.when(text.rlike(r"\A[0-9]{2}-[A-Za-z]{3}-[0-9]{2}\z"), iso.try_cast("date"))
