"""Monthly payroll, review warnings and pay-period checks.

Payroll pays each person's unpaid, unflagged hours of a calendar month at
their *current* rate, with hours beyond the standard month at the overtime
factor.  People with hours awaiting review get a warning; their other hours
are still paid.  Nothing is marked paid here.

Plan shape: the time log is filtered (pushed into the Parquet scan), summed
per person with a map-side partial aggregate, and only then joined to the
staff table, whose size the planner checks before broadcasting it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagegrid.functions.columns import MONEY, date_range_filter, month_start, overtime_pay, price_hours, stored_month
from wagegrid.policy import CODED, Policy

# Reasons a requested pay period is refused, in the order they are checked.
PERIOD_REASONS = (
    "MISSING_VALUE",
    "MONTH_MISMATCH",
    "YEAR_MISMATCH",
    "BEGIN_AFTER_END",
    "NOT_MONTH_START",
    "NOT_MONTH_END",
)


def period_reason(begin: Column, end: Column) -> Column:
    """First reason a ``[begin, end]`` period is not exactly one calendar month, else NULL."""
    return (
        F.when(begin.isNull() | end.isNull(), F.lit("MISSING_VALUE"))
        .when(F.month(begin) != F.month(end), F.lit("MONTH_MISMATCH"))
        .when(F.year(begin) != F.year(end), F.lit("YEAR_MISMATCH"))
        .when(begin > end, F.lit("BEGIN_AFTER_END"))
        .when(F.dayofmonth(begin) != 1, F.lit("NOT_MONTH_START"))
        .when(end != F.last_day(end), F.lit("NOT_MONTH_END"))
    )


def check_period(begin: dt.date | None, end: dt.date | None) -> None:
    """Raise ``ValueError(reason)`` unless the period is one whole calendar month."""
    if begin is None or end is None:
        raise ValueError("MISSING_VALUE")
    if begin.month != end.month:
        raise ValueError("MONTH_MISMATCH")
    if begin.year != end.year:
        raise ValueError("YEAR_MISMATCH")
    if begin > end:
        raise ValueError("BEGIN_AFTER_END")
    if begin.day != 1:
        raise ValueError("NOT_MONTH_START")
    if (end + dt.timedelta(days=1)).day != 1:
        raise ValueError("NOT_MONTH_END")


def check_pay_periods(periods: DataFrame) -> DataFrame:
    """One row per requested period with ``valid`` and the first failing ``reason``."""
    reason = period_reason(F.col("month_begin"), F.col("month_end"))
    return periods.select(
        "period_id", "month_begin", "month_end", reason.isNull().alias("valid"), reason.alias("reason")
    )


def _payable(logs: DataFrame) -> Column:
    # "= false" in the rules also drops NULL flags; ~NULL is NULL and filters out.
    return ~F.col("required_review") & ~F.col("is_paid")


def _flagged_unpaid(logs: DataFrame) -> Column:
    return F.col("required_review") & ~F.col("is_paid")


def _in_period(logs: DataFrame, begin: dt.date, end: dt.date) -> Column:
    return date_range_filter(logs.columns, begin, end)


def payable_hours(logs: DataFrame, begin: dt.date, end: dt.date) -> DataFrame:
    """``employee_id, worked_hours``: summed payable hours in ``[begin, end]``."""
    return (
        logs.filter(_in_period(logs, begin, end) & _payable(logs))
        .groupBy("employee_id")
        .agg(F.sum("work_hours").cast("bigint").alias("worked_hours"))
    )


def _rates(employees: DataFrame) -> DataFrame:
    return employees.select("employee_id", "rate")


def monthly_payroll(
    logs: DataFrame,
    employees: DataFrame,
    begin: dt.date,
    end: dt.date,
    policy: Policy = CODED,
) -> DataFrame:
    """``id, worked_hours, salary`` for one calendar month, at the current rates.

    Raises ``ValueError`` with the reason code if the period is not one whole
    calendar month.
    """
    check_period(begin, end)
    hours = payable_hours(logs, begin, end)
    return hours.join(_rates(employees), "employee_id", "left").select(
        F.col("employee_id").alias("id"),
        "worked_hours",
        price_hours("worked_hours", "rate", policy).alias("salary"),
    )


def monthly_payroll_named(
    logs: DataFrame,
    employees: DataFrame,
    begin: dt.date,
    end: dt.date,
    policy: Policy = CODED,
) -> DataFrame:
    """The stated four-column form: ``id, employee, worked_hours, salary``, most hours first."""
    check_period(begin, end)
    hours = payable_hours(logs, begin, end)
    return (
        hours.join(employees.select("employee_id", "name", "rate"), "employee_id", "left")
        .select(
            F.col("employee_id").alias("id"),
            F.col("name").alias("employee"),
            "worked_hours",
            price_hours("worked_hours", "rate", policy).alias("salary"),
        )
        .orderBy(F.col("worked_hours").desc(), F.col("id"))
    )


def _warning_people(logs: DataFrame, begin: dt.date, end: dt.date) -> DataFrame:
    return (
        logs.filter(_in_period(logs, begin, end) & _flagged_unpaid(logs))
        .groupBy("employee_id")
        .agg(F.sum("work_hours").cast("bigint").alias("flagged_hours"))
    )


def review_warnings(
    logs: DataFrame, employees: DataFrame, begin: dt.date, end: dt.date
) -> DataFrame:
    """``id, name, message``: one warning per person with flagged, unpaid hours in the month."""
    check_period(begin, end)
    people = _warning_people(logs, begin, end)
    named = people.join(employees.select("employee_id", "name"), "employee_id", "left")
    message = F.concat(
        F.lit("Warning! Employee with id = "),
        F.col("employee_id"),
        F.lit(", name = "),
        F.coalesce(F.col("name"), F.lit("NULL")),
        F.lit(" hours must be reviewed!"),
    )
    return named.select(F.col("employee_id").alias("id"), "name", message.alias("message"))


def review_warnings_short(
    logs: DataFrame, employees: DataFrame, begin: dt.date, end: dt.date
) -> DataFrame:
    """The stated short warning, ``id, flagged_hours, message``."""
    check_period(begin, end)
    people = _warning_people(logs, begin, end)
    named = people.join(employees.select("employee_id", "name"), "employee_id", "left")
    message = F.concat(
        F.lit("Warning! Employee "),
        F.coalesce(F.col("name"), F.lit("NULL")),
        F.lit(" hours must be reviewed!"),
    )
    return named.select(F.col("employee_id").alias("id"), "flagged_hours", message.alias("message"))


def monthly_hours(logs: DataFrame) -> DataFrame:
    """``month, employee_id, worked_hours`` of payable hours for every month in one pass."""
    return (
        logs.filter(_payable(logs))
        .groupBy(month_start("work_date").alias("month"), "employee_id")
        .agg(F.sum("work_hours").cast("bigint").alias("worked_hours"))
    )


def payroll_by_month(logs: DataFrame, employees: DataFrame, policy: Policy = CODED) -> DataFrame:
    """``month, id, worked_hours, salary``: the monthly payroll of every month with logs."""
    return (
        monthly_hours(logs)
        .join(_rates(employees), "employee_id", "left")
        .select(
            "month",
            F.col("employee_id").alias("id"),
            "worked_hours",
            price_hours("worked_hours", "rate", policy).alias("salary"),
        )
    )


def overtime_by_month(logs: DataFrame, employees: DataFrame, policy: Policy = CODED) -> DataFrame:
    """``month, id, overtime_hours, overtime_pay`` for months with hours beyond the standard."""
    std = policy.standard_month_hours
    return (
        monthly_hours(logs)
        .filter(F.col("worked_hours") > std)
        .join(_rates(employees), "employee_id", "left")
        .select(
            "month",
            F.col("employee_id").alias("id"),
            (F.col("worked_hours") - F.lit(std)).alias("overtime_hours"),
            overtime_pay("worked_hours", "rate", policy).alias("overtime_pay"),
        )
    )


def _valid_months(periods: DataFrame) -> DataFrame:
    """``period_id, month`` of the valid periods.

    Each of them begins before it ends; Spark prunes the months of the time log only for
    filters with such a plain comparison.
    """
    ordered = F.col("month_begin") <= F.col("month_end")
    return check_pay_periods(periods).filter(F.col("valid") & ordered).select("period_id", F.col("month_begin").alias("month"))


def payroll_for_periods(
    periods: DataFrame, logs: DataFrame, employees: DataFrame, policy: Policy = CODED
) -> DataFrame:
    """``period_id, employee_id, worked_hours, salary`` for every valid requested period.

    Hours are summed once per (month, person) for the requested months only,
    then fanned out to the periods; two periods of one month get the same rows.
    """
    valid = _valid_months(periods)
    months = valid.select("month").distinct()
    hours = (
        logs.filter(_payable(logs))
        .withColumn("month", stored_month(logs.columns))
        .join(months, "month", "left_semi")
        .groupBy("month", "employee_id")
        .agg(F.sum("work_hours").cast("bigint").alias("worked_hours"))
    )
    priced = hours.join(_rates(employees), "employee_id", "left").select(
        "month",
        "employee_id",
        "worked_hours",
        price_hours("worked_hours", "rate", policy).alias("salary"),
    )
    return valid.join(priced, "month").select("period_id", "employee_id", "worked_hours", "salary")


def warnings_for_periods(periods: DataFrame, logs: DataFrame, employees: DataFrame) -> DataFrame:
    """``period_id, id, name, message``: the review warnings of every valid period."""
    valid = _valid_months(periods)
    people = (
        logs.filter(_flagged_unpaid(logs))
        .withColumn("month", stored_month(logs.columns))
        .join(valid.select("month").distinct(), "month", "left_semi")
        .groupBy("month", "employee_id")
        .agg(F.sum("work_hours").cast("bigint").alias("flagged_hours"))
    )
    named = people.join(employees.select("employee_id", "name"), "employee_id", "left")
    message = F.concat(
        F.lit("Warning! Employee with id = "),
        F.col("employee_id"),
        F.lit(", name = "),
        F.coalesce(F.col("name"), F.lit("NULL")),
        F.lit(" hours must be reviewed!"),
    )
    return valid.join(named, "month").select(
        "period_id", F.col("employee_id").alias("id"), "name", message.alias("message")
    )


def project_labour_cost(logs: DataFrame, employees: DataFrame, policy: Policy = CODED) -> DataFrame:
    """``project_id, month, hours, people, cost, unpriced_hours``: what each project cost in pay.

    A person's pay for a month, overtime included, is shared over their projects by hours.
    Entries awaiting review do not count; paid ones do.  People without a rate
    add hours but no cost.
    """
    pairs = (
        logs.filter(~F.col("required_review"))
        .groupBy(month_start("work_date").alias("month"), "employee_id", "project_id")
        .agg(F.sum("work_hours").cast("bigint").alias("hours"))
    )
    totals = pairs.groupBy("month", "employee_id").agg(F.sum("hours").alias("all_hours"))
    paid = totals.join(_rates(employees), "employee_id", "left").select(
        "month", "employee_id", "all_hours", price_hours("all_hours", "rate", policy).cast("double").alias("pay")
    )
    share = F.when(F.col("all_hours") != 0, F.col("pay") * F.col("hours") / F.col("all_hours"))
    return (
        pairs.join(paid, ["month", "employee_id"])
        .groupBy("project_id", "month")
        .agg(
            F.sum("hours").cast("bigint").alias("hours"),
            F.count(F.lit(1)).alias("people"),
            F.coalesce(F.sum(share), F.lit(0.0)).alias("cost"),
            F.sum(F.when(F.col("pay").isNull(), F.col("hours")).otherwise(0)).cast("bigint").alias("unpriced_hours"),
        )
    )


def unpaid_hours_backlog(logs: DataFrame) -> DataFrame:
    """``employee_id, unpaid_hours, months, oldest``: hours payroll has yet to settle."""
    return (
        logs.filter(_payable(logs))
        .groupBy("employee_id")
        .agg(
            F.sum("work_hours").cast("bigint").alias("unpaid_hours"),
            F.count_distinct(month_start("work_date")).alias("months"),
            F.min("work_date").alias("oldest"),
        )
    )


def reprice(payroll: DataFrame, new_rates: DataFrame, policy: Policy = CODED) -> DataFrame:
    """Price a payroll's hours again at other rates: ``id, worked_hours, old_salary, salary``."""
    rates = new_rates.select(F.col("employee_id").alias("id"), F.col("rate").alias("new_rate"))
    return payroll.join(rates, "id", "left").select(
        "id",
        "worked_hours",
        F.col("salary").alias("old_salary"),
        price_hours("worked_hours", "new_rate", policy).alias("salary"),
    )


def payroll_at_history_rates(
    logs: DataFrame,
    employees: DataFrame,
    timeline: DataFrame,
    begin: dt.date,
    end: dt.date,
    policy: Policy = CODED,
) -> DataFrame:
    """One month's pay with each day priced at the rate in force that day.

    ``timeline`` holds rate periods (``employee_id, rate, from_date,
    valid_to``; see the rate timeline).  Payable hours are summed per person
    and day; each day takes the rate of the period covering it, or the
    current rate when no period does.  The first 160 hours of the month, in
    work-day order, are regular and later hours are overtime at 1.25, so a
    rise in the middle of the month prices exactly the hours after it.

    Returns ``id, worked_hours, salary, current_rate_salary, history_days,
    current_rate_days``.  Days are an equi-join on the person plus a range
    condition on the date, one match per day; the running total is a window
    per person over that month's days only.
    """
    check_period(begin, end)
    std = policy.standard_month_hours
    daily = (
        logs.filter(_in_period(logs, begin, end) & _payable(logs))
        .groupBy("employee_id", "work_date")
        .agg(F.sum("work_hours").cast("bigint").alias("h"))
    )
    periods = timeline.select(
        "employee_id",
        F.col("rate").alias("period_rate"),
        F.col("from_date").alias("p_from"),
        F.coalesce("valid_to", F.lit(dt.date(9999, 12, 31))).alias("p_to"),
    ).filter(
        # Only non-empty periods that overlap the month: at most one per day per person,
        # however long a person's history is.
        (F.col("p_from") <= F.lit(end))
        & (F.col("p_to") >= F.lit(begin))
        & (F.col("p_to") >= F.col("p_from"))
    )
    cond = (
        (daily["employee_id"] == periods["employee_id"])
        & (daily["work_date"] >= periods["p_from"])
        & (daily["work_date"] <= periods["p_to"])
    )
    dated = daily.join(periods, cond, "left").select(daily["employee_id"], "work_date", "h", "period_rate")
    current = employees.select("employee_id", F.col("rate").alias("current_rate"))
    w = Window.partitionBy("employee_id").orderBy("work_date")
    before = F.coalesce(F.sum("h").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    priced = (
        dated.join(current, "employee_id", "left")
        .withColumn("rate", F.coalesce("period_rate", "current_rate").cast("bigint"))
        .withColumn("regular", F.greatest(F.least(F.col("h"), F.lit(std) - before), F.lit(0)))
        .withColumn("extra", F.col("h") - F.col("regular"))
    )
    factor = F.lit(policy.overtime_factor).cast("decimal(6,4)")
    day_pay = (F.col("regular") * F.col("rate")).cast("decimal(24,2)") + (
        F.col("extra") * F.col("rate")
    ).cast("decimal(22,0)") * factor
    return (
        priced.groupBy("employee_id")
        .agg(
            F.sum("h").cast("bigint").alias("worked_hours"),
            F.sum(day_pay).alias("pay"),
            F.first("current_rate").alias("current_rate"),
            F.count(F.when(F.col("period_rate").isNotNull(), 1)).alias("history_days"),
            F.count(F.when(F.col("period_rate").isNull(), 1)).alias("current_rate_days"),
        )
        .select(
            F.col("employee_id").alias("id"),
            "worked_hours",
            F.col("pay").cast("decimal(14,2)").alias("salary"),
            price_hours("worked_hours", "current_rate", policy).alias("current_rate_salary"),
            "history_days",
            "current_rate_days",
        )
    )


def split_payment_shortfall(logs: DataFrame, employees: DataFrame, policy: Policy = CODED) -> DataFrame:
    """``month, employee_id, paid_hours, unpaid_hours, due, shortfall`` of people who lose overtime pay.

    A month's payroll prices the unpaid hours alone, so hours paid earlier no longer count toward overtime.
    ``due`` is what the unpaid hours bring on top of the paid ones, ``shortfall`` what the payroll leaves
    out of it.  All paid hours count as one earlier payment; people outside ``employees`` have no rate.
    """
    def hours(paid: Column) -> Column:
        return F.sum(F.when(paid, F.col("work_hours")).otherwise(0)).cast("bigint")

    worked = logs.filter(~F.col("required_review")).groupBy(stored_month(logs.columns).alias("month"), "employee_id").agg(
        hours(F.col("is_paid")).alias("paid_hours"), hours(~F.col("is_paid")).alias("unpaid_hours")
    )
    due = price_hours(F.col("paid_hours") + F.col("unpaid_hours"), "rate", policy) - price_hours("paid_hours", "rate", policy)
    # Only who has both kinds of hours, and overtime in all, can lose any.
    split = (F.col("paid_hours") > 0) & (F.col("unpaid_hours") > 0)
    split &= F.col("paid_hours") + F.col("unpaid_hours") > policy.standard_month_hours
    owed = worked.filter(split).join(_rates(employees), "employee_id").withColumn("due", due.cast(MONEY))
    shortfall = (F.col("due") - price_hours("unpaid_hours", "rate", policy)).cast(MONEY)
    return owed.select("month", "employee_id", "paid_hours", "unpaid_hours", "due", shortfall.alias("shortfall")).filter("shortfall > 0")
