"""Text labels in the app's hour-and-minute and Italian date styles.

All arithmetic is on integer milliseconds; minutes round half up and 60
minutes carry into the hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from restledger.functions.units import MS_PER_HOUR, MS_PER_MINUTE

# Italian short weekday names, Monday first.
WEEKDAYS_IT = ["lun", "mar", "mer", "gio", "ven", "sab", "dom"]

# Italian short month names, January first.
MONTHS_IT = ["gen", "feb", "mar", "apr", "mag", "giu", "lug", "ago", "set", "ott", "nov", "dic"]


def hours_minutes(ms: Column) -> tuple[Column, Column]:
    """Whole hours and rounded minutes of |ms|, with 60 minutes carried."""
    a = F.abs(ms)
    h = (a / F.lit(MS_PER_HOUR)).cast("bigint")
    rem = a % F.lit(MS_PER_HOUR)
    m = F.floor((rem + F.lit(MS_PER_MINUTE // 2)) / F.lit(MS_PER_MINUTE)).cast("bigint")
    carry = m >= 60
    return (F.when(carry, h + 1).otherwise(h), F.when(carry, F.lit(0)).otherwise(m))


def compact(ms: Column) -> Column:
    """'0h', '8h', '0h 30m', '-1h 5m'."""
    h, m = hours_minutes(ms)
    body = F.concat(h.cast("string"), F.lit("h"), F.when(m > 0, F.concat(F.lit(" "), m.cast("string"), F.lit("m"))).otherwise(F.lit("")))
    return (
        F.when(ms.isNull(), F.lit(None).cast("string"))
        .when((h == 0) & (m == 0), F.lit("0h"))
        .otherwise(F.concat(F.when(ms < 0, F.lit("-")).otherwise(F.lit("")), body))
    )


def signed(ms: Column) -> Column:
    """Compact, with a leading '+' when the debt is positive."""
    return F.when(ms > 0, F.concat(F.lit("+"), compact(ms))).otherwise(compact(ms))


def headline(ms: Column) -> Column:
    """'4 h e 49 min'; any negative debt reads '0 h e 0 min'."""
    h, m = hours_minutes(ms)
    return (
        F.when(ms.isNull(), F.lit(None).cast("string"))
        .when(ms < 0, F.lit("0 h e 0 min"))
        .otherwise(F.concat(h.cast("string"), F.lit(" h e "), m.cast("string"), F.lit(" min")))
    )


def target_label(ms: Column) -> Column:
    """'8h', '7h 05m'."""
    h, m = hours_minutes(ms)
    return F.when(ms.isNull(), F.lit(None).cast("string")).when(m == 0, F.concat(h.cast("string"), F.lit("h"))).otherwise(
        F.concat(h.cast("string"), F.lit("h "), F.lpad(m.cast("string"), 2, "0"), F.lit("m"))
    )


def weekday_it(night: Column) -> Column:
    """Italian short weekday name of a date."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS_IT])
    # weekday() is 0 for Monday.
    return F.element_at(names, F.weekday(night) + 1)


def month_it(night: Column) -> Column:
    """Italian short month name of a date."""
    names = F.array(*[F.lit(n) for n in MONTHS_IT])
    return F.element_at(names, F.month(night))


def date_time(at: Column) -> Column:
    """'31/03/2024, 08:05' in UTC, whatever the session's time zone."""
    return F.date_format(F.to_utc_timestamp(at, F.current_timezone()), "dd/MM/yyyy, HH:mm")


# Italian zone names shown on the dashboard, by zone.
ZONE_NAMES_IT = {
    "optimal": "Ottimale",
    "slight": "Lieve deficit",
    "large": "Deficit moderato",
    "critical": "Deficit elevato",
}


def zone_name_it(zone: Column) -> Column:
    """Italian display name of a zone ('optimal' -> 'Ottimale')."""
    out = F.lit(None).cast("string")
    for key, name in reversed(list(ZONE_NAMES_IT.items())):
        out = F.when(zone == key, F.lit(name)).otherwise(out)
    return out
