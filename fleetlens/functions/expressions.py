"""Scalar Column expressions shared by the reports and rules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC = "decimal(38,0)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: Column, b: Column) -> Column:
    """Exact integral division (SQL ``a div b``), truncating toward zero."""
    return F.call_function("div", a, b)


def pct(num: Column | str, den: Column | str, digits: int) -> Column:
    """``100 * num / den`` computed exactly and rounded half up to ``digits`` decimals, as double.

    Evaluated as ``floor((2 * 10^(digits+2) * num + den) / (2 * den)) / 10^digits`` in
    38-digit decimals, so no binary rounding takes part.  The caller guards
    ``den > 0``; both arguments are non-negative counters.
    """
    n, d = col(num).cast(DEC), col(den).cast(DEC)
    scale = 10 ** digits
    return idiv(n * F.lit(2 * 100 * scale) + d, d * F.lit(2)).cast("double") / F.lit(float(scale))


_UNITS = ("kB", "MB", "GB", "TB", "PB")


def size_pretty(nbytes: Column | str) -> Column:
    """Byte count as text the way the server prints sizes.

    Below 10240: ``'N bytes'``.  Otherwise ``h = bytes div 512``; while
    ``h >= 20479`` divide by 1024 and step the unit kB, MB, GB, TB, PB; print
    ``(h + 1) div 2``, a space and the unit.  NULL stays NULL.
    """
    b = col(nbytes).cast("bigint")
    h = idiv(b, F.lit(512))
    out = None
    for step, unit in enumerate(_UNITS):
        hs = idiv(h, F.lit(1024 ** step)) if step else h
        text = F.concat(idiv(hs + F.lit(1), F.lit(2)).cast("string"), F.lit(" " + unit))
        cond = (hs < F.lit(20479)) if step < len(_UNITS) - 1 else F.lit(True)
        out = F.when(cond, text) if out is None else out.when(cond, text)
    return F.when(b.isNull(), F.lit(None).cast("string")).when(
        b < F.lit(10240), F.concat(b.cast("string"), F.lit(" bytes"))).otherwise(out)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded half away from zero; NULL if either is NULL."""
    micros = (F.unix_micros(col(end)) - F.unix_micros(col(start))).cast("decimal(20,0)")
    return F.round(micros / F.lit(1000000), 0).cast("bigint")


def floor_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, floored."""
    micros = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return F.floor(micros / F.lit(1000000)).cast("bigint")


def grade_pct(p: Column | str, reverse: bool = False) -> Column:
    """Traffic-light grade of a percentage.

    Normal: ok above 95, warn above 80, else danger.  Reversed (for ratios
    where less is better): ok below 5, warn below 20, else danger.  NULL is N/A.
    """
    v = col(p)
    if reverse:
        graded = F.when(v < 5, "ok").when(v < 20, "warn").otherwise("danger")
    else:
        graded = F.when(v > 95, "ok").when(v > 80, "warn").otherwise("danger")
    return F.when(v.isNull(), F.lit("N/A")).otherwise(graded)


def age_text(seconds: Column | str) -> Column:
    """A floored age in seconds as ``'Ns ago'``, ``'Nm ago'``, ``'Nh ago'`` or ``'Nd ago'``."""
    a = col(seconds)

    def unit(div: int, suffix: str) -> Column:
        return F.concat(F.floor(a / F.lit(div)).cast("bigint").cast("string"), F.lit(suffix))

    return (F.when(a.isNull(), F.lit(None).cast("string"))
            .when(a < 60, F.concat(a.cast("string"), F.lit("s ago")))
            .when(a < 3600, unit(60, "m ago"))
            .when(a < 86400, unit(3600, "h ago"))
            .otherwise(unit(86400, "d ago")))


def compact_number(n: Column | str) -> Column:
    """Counts for display: millions as ``'1.2M'``, thousands as ``'3.4K'``, NULL as a dash."""
    v = col(n)

    def one_decimal(x: Column) -> Column:
        # half up, as fixed-decimal display rounds; no thousands separators
        return F.format_string("%.1f", F.round(x, 1))

    return (F.when(v.isNull(), F.lit("-"))
            .when(v >= 1_000_000, F.concat(one_decimal(v / 1_000_000), F.lit("M")))
            .when(v >= 1_000, F.concat(one_decimal(v / 1_000), F.lit("K")))
            .otherwise(v.cast("string")))


# Status codes of pg_trigger.tgenabled and their names.
TRIGGER_STATUS = {"O": "ENABLED", "D": "DISABLED", "R": "REPLICA", "A": "ALWAYS"}


def trigger_status(code: Column | str) -> Column:
    """Decode a trigger's enabled code (case-sensitive); unknown codes give NULL."""
    c = col(code)
    out = None
    for k, v in TRIGGER_STATUS.items():
        out = F.when(c == k, v) if out is None else out.when(c == k, v)
    return out.otherwise(F.lit(None).cast("string"))


def highest_placeholder(query: Column | str) -> Column:
    """Largest n among ``$n`` placeholders in a statement text, 0 when there is none."""
    nums = F.regexp_extract_all(col(query), F.lit(r"\$([0-9]+)"), 1)
    # a number that no int holds is no placeholder; try_cast makes it NULL, which the maximum skips
    return F.coalesce(F.array_max(F.transform(nums, lambda x: x.try_cast("int"))), F.lit(0))


def starts_with_select(query: Column | str) -> Column:
    """True when the text, after leading spaces, tabs, CR and LF, starts with SELECT in any case."""
    return F.coalesce(col(query).rlike(r"^[ \t\r\n]*(?i:select)"), F.lit(False))


def short_decimal_text(x: Column | str) -> Column:
    """A double as its shortest round-trip decimal with at least one fractional digit (20.0, 33.33)."""
    s = col(x).cast("double").cast("string")
    return F.when(s.rlike(r"^-?[0-9]+$"), F.concat(s, F.lit(".0"))).otherwise(s)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)
