"""Column expressions used throughout the panel: year parsing, safe casts,
unit rescaling, rounding and UTC calendar helpers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YEARLY_TIME_PATTERN = r"^YR[0-9]{4}$"

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN is not a value: turn it into NULL (NaN would win max and survive fills)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_yearly_time(c) -> Column:
    """True when the time text is 'YR' followed by exactly four digits."""
    return _col(c).rlike(YEARLY_TIME_PATTERN)


def try_year_from_prefixed(c) -> Column:
    """'YR2015' -> 2015; NULL when the text is not 'YR' plus four digits."""
    c = _col(c)
    return F.when(is_yearly_time(c), F.substring(c, 3, 4).cast("long"))


def year_from_prefixed(c, what: str = "time") -> Column:
    """'YR2015' -> 2015, failing the job on any other text.

    Use it only on rows already selected by membership filters; on a join's
    input prefer :func:`try_year_from_prefixed` plus a guarded check.
    """
    c = _col(c)
    return F.when(is_yearly_time(c), F.substring(c, 3, 4).cast("long")).otherwise(
        F.raise_error(F.concat(F.lit(f"malformed {what}: "), F.coalesce(c, F.lit("NULL"))))
    )


def try_year_from_range_end(c) -> Column:
    """'2020-2022' -> 2022 and '2011' -> 2011; NULL when the text is no integer."""
    c = _col(c)
    text = F.when(c.contains("-"), F.substring(c, -4, 4)).otherwise(c)
    return text.try_cast("long")


def year_prefix(c) -> Column:
    """First four characters of the value as text; never fails."""
    return F.substring(_col(c).cast("string"), 1, 4)


def year_text_key(c) -> Column:
    """The BIGINT year whose text equals the first four characters of ``c``.

    Joining on this key is exactly ``CAST(year AS STRING) = LEFT(c, 4)``:
    '2011-07-01' -> 2011, while 'n/a', '+201' or ' 201' match no year.
    """
    prefix = year_prefix(c)
    y = prefix.try_cast("long")
    return F.when(y.cast("string") == prefix, y)


def safe_double(c) -> Column:
    """Cast to DOUBLE, NULL when the text does not parse ('<2.5', '1,234')."""
    return _col(c).try_cast("double")


def strict_cast(c, type_name: str) -> Column:
    """Cast that fails the job on malformed input (ANSI casts)."""
    return _col(c).cast(type_name)


def round_half_away(c, digits: int) -> Column:
    """Round to ``digits`` decimals with ties away from zero, scaling in binary
    first: round(x * 10^d) / 10^d."""
    scale = float(10**digits)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale)


def round_half_even(c, digits: int) -> Column:
    """Round to ``digits`` decimals with ties to even: rint(x * 10^d) / 10^d."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def percent_to_fraction(c, digits: int = 4) -> Column:
    """Percent -> fraction, rounded half away from zero (no clamping)."""
    return round_half_away(_col(c) / F.lit(100.0), digits)


def to_millions(c, digits: int = 2) -> Column:
    """Count -> millions, rounded half away from zero."""
    return round_half_away(_col(c) / F.lit(1_000_000.0), digits)


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def week_monday(c) -> Column:
    """The Monday that starts the week of a DATE."""
    d = _col(c)
    return F.date_sub(d, ((F.dayofweek(d) + F.lit(5)) % F.lit(7)).cast("int"))


def days_since_new_year_after(ts, year) -> Column:
    """Whole days (floor) from 1 January of year + 1 (UTC) to ``ts``."""
    start_day = F.unix_date(F.make_date(_col(year).cast("int") + F.lit(1), F.lit(1), F.lit(1)))
    micros = F.unix_micros(_col(ts)) - start_day.cast("long") * F.lit(_MICROS_PER_DAY)
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("long")


def utc_timestamp(moment) -> Column:
    """A timestamp literal for a moment given as UTC text ('2025-07-07' or
    '2025-07-07 00:00:00'), a naive datetime taken as UTC, or an aware
    datetime; independent of the session time zone."""
    import datetime as _dt

    if isinstance(moment, str):
        moment = _dt.datetime.fromisoformat(moment.strip())
    if isinstance(moment, _dt.date) and not isinstance(moment, _dt.datetime):
        moment = _dt.datetime(moment.year, moment.month, moment.day)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    micros = round(moment.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))
