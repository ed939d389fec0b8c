"""Reusable, JVM-side column expressions.

Everything here is built from ``pyspark.sql.functions`` so that it stays
inside whole-stage code generation; none of it calls back into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagegrid.policy import CODED, Policy

# Canonical text form of a UUID: 8-4-4-4-12 lower-case hexadecimal digits.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

# Money columns: whole units per hour times hours, to the cent.
MONEY = "decimal(14,2)"
_WIDE_MONEY = "decimal(24,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: Column | str) -> Column:
    """Strip leading and trailing spaces and tabs (and other ASCII blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalise_uuid(c: Column | str) -> Column:
    """Trim and lower-case a client-typed id; NULL unless it is a canonical UUID."""
    v = F.lower(trim_blanks(c))
    return F.when(v.rlike(UUID_PATTERN), v)


def trunc_div(a: Column, b: Column | int) -> Column:
    """Integer quotient truncated toward zero (SQL ``div``): -4995 div 100 = -49."""
    return F.call_function("div", _col(a), b if isinstance(b, Column) else F.lit(b))


def floor_div(a: Column, b: Column | int) -> Column:
    """Integer quotient rounded toward minus infinity, for a positive divisor."""
    b = b if isinstance(b, Column) else F.lit(b)
    return trunc_div(a - F.pmod(a, b), b)


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(c), "month")


def stored_month(df_columns: list[str]) -> Column:
    """The month of ``work_date``: where the time log is stored by month, the column that
    joins can prune whole folders by."""
    return F.col("work_month") if "work_month" in df_columns else month_start("work_date")


def date_range_filter(df_columns: list[str], begin, end) -> Column:
    """``work_date`` in ``[begin, end]``, plus the matching ``work_month`` range when the
    time log is stored partitioned by month, so whole months are pruned from the scan."""
    cond = F.col("work_date").between(F.lit(begin), F.lit(end))
    if "work_month" in df_columns:
        cond = cond & F.col("work_month").between(month_start(F.lit(begin)), month_start(F.lit(end)))
    return cond


def name_key(c: Column | str) -> Column:
    """Name compared without case or spacing: trimmed, inner white space collapsed, case folded.

    White space is any of Unicode's.  Upper case first makes ``ß`` and ``SS`` equal, the
    replacement ``ẞ`` as well; it also keeps Spark from reducing both case changes to one.
    """
    spaced = F.regexp_replace(_col(c), r"(?U)\s+", " ")
    return F.lower(F.replace(F.upper(F.btrim(spaced)), F.lit("ẞ"), F.lit("SS")))


def price_hours(hours: Column | str, rate: Column | str, policy: Policy = CODED, money: str = MONEY) -> Column:
    """Pay for ``hours`` at ``rate``: time and a quarter beyond the standard month.

    ``h * r`` up to the standard month, else ``160 * r + (h - 160) * r * 1.25``,
    computed exactly in decimals and returned as ``decimal(14,2)`` or the given type.  A NULL
    rate (unknown employee) gives a NULL salary, and so does pay too large for the type.
    """
    h = _col(hours).cast("bigint")
    r = _col(rate).cast("bigint")
    std = policy.standard_month_hours
    factor = F.lit(Decimal(policy.overtime_factor)).cast("decimal(6,4)")
    regular = (F.least(h, F.lit(std)) * r).cast(_WIDE_MONEY)
    extra = (F.greatest(h - F.lit(std), F.lit(0)) * r).cast("decimal(22,0)") * factor
    return (regular + extra).try_cast(money)


def overtime_pay(hours: Column | str, rate: Column | str, policy: Policy = CODED) -> Column:
    """Pay for the hours beyond the standard month alone, at the overtime factor."""
    h = _col(hours).cast("bigint")
    r = _col(rate).cast("bigint")
    factor = F.lit(Decimal(policy.overtime_factor)).cast("decimal(6,4)")
    over = F.greatest(h - F.lit(policy.standard_month_hours), F.lit(0))
    return ((over * r).cast("decimal(22,0)") * factor).cast(MONEY)
