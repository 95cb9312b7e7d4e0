"""Column expressions shared by the analyses.

All are built-in Spark expressions, so they run in the JVM and stay inside
whole-stage codegen where Spark supports it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is stored as doubles holding two-decimal amounts.  Summing them as
# decimal(18, 2) makes totals exact and independent of partition order.
MONEY = "decimal(18,2)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_days(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed time from `earlier` to `later` in whole days, truncated toward zero.

    36 hours is 1 and minus 36 hours is -1; a null on either side gives null.
    Takes the DAY field of the day-time interval, which never depends on the
    session time zone (unlike datediff, which counts midnights).
    """
    return F.extract(F.lit("DAY"), _c(later) - _c(earlier))


def elapsed_seconds(later: Column | str, earlier: Column | str) -> Column:
    """Exact elapsed seconds between two wall-clock timestamps, as a double."""
    interval = _c(later) - _c(earlier)
    micros = (
        F.extract(F.lit("DAY"), interval).cast("long") * 86_400_000_000
        + F.extract(F.lit("HOUR"), interval).cast("long") * 3_600_000_000
        + F.extract(F.lit("MINUTE"), interval).cast("long") * 60_000_000
        + (F.extract(F.lit("SECOND"), interval) * 1_000_000).cast("long")
    )
    return micros.cast("double") / F.lit(1_000_000.0)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed elapsed hours from `earlier` to `later`, as a double."""
    return elapsed_seconds(later, earlier) / F.lit(3600.0)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed elapsed days from `earlier` to `later`, as a double (seconds / 86,400)."""
    return elapsed_seconds(later, earlier) / F.lit(86400.0)


def money(c: Column | str) -> Column:
    """A two-decimal money amount as an exact decimal."""
    return _c(c).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of two-decimal amounts, as decimal(18, 2)."""
    return F.sum(money(c)).cast(MONEY)


def half_up_mean(total: Column, n: Column) -> Column:
    """total / n rounded half away from zero to 2 places, exactly, as decimal(18, 2).

    `total` has at most 2 decimal places (a money sum or a sum of whole
    days).  The rounding is done in integer hundredths,
    sign(s) * floor((2|s| + n) / 2n), so no intermediate scale can tip a value
    sitting just below a half-cent boundary, however many rows are averaged.
    Null when n is 0 or total is null.
    """
    s = (total.cast("decimal(38,2)") * F.lit(100)).cast("decimal(38,0)")
    nn = n.cast("decimal(38,0)")
    top, bottom = F.abs(s) * F.lit(2) + nn, nn * F.lit(2)
    # Without its remainder the quotient is whole, so decimal division cannot round it.
    quotient = ((top - top % bottom) / bottom).cast("long")
    cents = F.when(nn > 0, F.signum(s).cast("long") * quotient)
    return (cents.cast("decimal(38,0)") / F.lit(100)).cast(MONEY)


# Letters with a stroke, which Unicode does not decompose, and stand-ins that no text contains.
STROKE_LETTERS = "ĐđŁłŦŧƗɨɄʉᵻᵾ"
STAND_INS = "".join(chr(0xFDD0 + i) for i in range(len(STROKE_LETTERS)))


def strip_accents(c: Column | str) -> Column:
    """Unicode-decompose and drop accent marks, in the JVM (commons-lang3).

    Letters with a stroke have no accent mark and stay as they are; the Java
    function alone would replace them.
    """
    col = _c(c)
    kept = F.translate(col, STROKE_LETTERS, STAND_INS)
    bare = F.call_function("reflect", F.lit("org.apache.commons.lang3.StringUtils"), F.lit("stripAccents"), kept)
    # reflect turns a null argument into the text 'null', so guard nulls here.
    return F.when(col.isNotNull(), F.translate(bare, STAND_INS, STROKE_LETTERS))


def normalize_name(c: Column | str) -> Column:
    """Fold a place name so that spellings of one place compare equal.

    Decompose Unicode and drop accent marks, lower-case, trim, and collapse
    inner runs of white space to one space.  Null stays null.
    """
    folded = F.lower(strip_accents(c))
    return F.trim(F.regexp_replace(folded, r"\s+", " "))


def clean_state(c: Column | str) -> Column:
    """A state code trimmed and upper-cased."""
    return F.upper(F.trim(_c(c)))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * 6371.0) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def band(value: Column, bounds: list[tuple[float, str]], missing: str | None = None) -> Column:
    """Label `value` by bands whose lower bound is inclusive.

    `bounds` lists (lower bound, label) pairs in ascending order; each band
    runs to the next lower bound and the last is open.  Values below the
    first bound, and nulls, get `missing`.
    """
    chain = None
    for lo, label in sorted(bounds, key=lambda t: t[0], reverse=True):
        cond = value >= F.lit(lo)
        chain = F.when(cond, F.lit(label)) if chain is None else chain.when(cond, F.lit(label))
    return chain.otherwise(F.lit(missing).cast("string"))
