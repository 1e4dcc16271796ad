"""Access-log times like ``01/Mar/2026:05:29:15 +0100`` to UTC ``TIMESTAMP_NTZ``.

The local wall-clock part is built with ``try_make_timestamp_ntz`` and the zone offset is
subtracted as a day-time interval, so the result never depends on the session time zone.
Unparseable times give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first, matched case-insensitively.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_TIME = r"^(\d{1,2})/([A-Za-z]{3})/(\d{4}):(\d{1,2}):(\d{1,2}):(\d{1,2})\s([+\-])(\d{2})(\d{2})$"


def log_time_to_utc(time: Column | str) -> Column:
    t = F.col(time) if isinstance(time, str) else time
    ok = t.rlike(_TIME)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _TIME, i)

    month_map = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    month = month_map[F.lower(part(2))]
    local = F.try_make_timestamp_ntz(
        part(3).try_cast("int"),
        month,
        part(1).try_cast("int"),
        part(4).try_cast("int"),
        part(5).try_cast("int"),
        part(6).try_cast("int"),
    )
    offset = F.make_dt_interval(F.lit(0), part(8).try_cast("int"), part(9).try_cast("int"), F.lit(0))
    utc = F.when(part(7) == "+", local - offset).otherwise(local + offset)
    return F.when(ok, utc)
