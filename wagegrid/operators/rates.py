"""Rate-change payloads, the ordered rate fold, indexation and scaling.

A rate-change payload is a JSON array of ``{employee_id, rate_change}``
objects.  Parsing, validation and explosion are narrow (per payload row, no
shuffle): the array is parsed once with ``from_json``, also if keys are repeated; every element is
checked with higher-order functions, and only then exploded with its
position.

Applying changes is a fold: each step ``r -> max(500, r + trunc(r*c/100))``
truncates and floors, so steps do not commute or combine and no window
product can replace them.  The fold runs per employee over that employee's
changes in ``(batch_id, pos)`` order: the changes are hash-partitioned by
employee, sorted inside each partition (the sort spills to disk as needed),
and walked by an Arrow-batched ``mapInPandas`` that carries one integer of
state.  Memory stays constant however many changes one employee has.

Rates are stored as 32-bit integers.  Many raises can take a rate beyond that: it is then null in
the output, while the fold goes on with the exact value, so that later cuts can bring it back.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagegrid.functions.columns import floor_div, normalise_uuid, trunc_div
from wagegrid.policy import CODED, Policy
from wagegrid.session import ship_package

# Payload rejection reasons, in check order.
PAYLOAD_REASONS = ("MISSING_VALUE", "MALFORMED_PAYLOAD", "EMPTY_PAYLOAD")

_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
_INT_MAX = 2**31 - 1
_ELEMENT = "struct<employee_id:string,rate_change:string>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _element_fields(x: Column) -> Column:
    return F.struct(
        F.get_json_object(x, "$.employee_id").alias("eid_raw"),
        F.get_json_object(x, "$.rate_change").alias("rc_raw"),
    )


def _rate_change_int(raw: Column) -> Column:
    return F.when(raw.rlike(_INTEGER_TEXT), raw.try_cast("int"))


def _malformed(e: Column) -> Column:
    bad_id = e["eid_raw"].isNotNull() & normalise_uuid(e["eid_raw"]).isNull()
    bad_rc = e["rc_raw"].isNotNull() & _rate_change_int(e["rc_raw"]).isNull()
    return bad_id | bad_rc


def _missing(e: Column) -> Column:
    return e["eid_raw"].isNull() | e["rc_raw"].isNull()


def _mixed_elements() -> Column:
    """The elements of a payload in which some are no objects: these have neither value, even strings that hold an object."""
    wrapped = F.try_parse_json(_wrapped())
    alone = F.size(F.try_variant_get(wrapped, "$", "array<variant>")) == 1
    values = F.when(alone, F.try_variant_get(wrapped, "$[0]", "array<variant>"))
    objects = F.zip_with(
        F.from_json("payload", "array<string>"),
        F.transform(values, lambda v: F.schema_of_variant(v).startswith("OBJECT")),
        lambda text, is_object: F.when(is_object, text),
    )
    return F.transform(objects, _element_fields)


def _wrapped() -> Column:
    """The payload as the only element of an array: text after it then makes the whole invalid."""
    return F.concat(F.lit("["), "payload", F.lit("]"))


def _once(rows: DataFrame, column: Column, name: str) -> DataFrame:
    """``rows`` with a costly column that Spark computes once.

    Written as a plain column, it would be repeated in each later filter and projection that uses it.
    """
    return rows.select("*", F.inline(F.array(F.struct(column.alias(name)))))


def _checked_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with their parsed ``elems`` and payload-level ``reject_reason``."""
    rows = payloads.select("batch_id", "submitted_at", "payload")
    rows = _once(rows, F.from_json(_wrapped(), f"array<array<{_ELEMENT}>>", _STRICT), "parsed")
    usual = F.when(F.size("parsed") == 1, F.get("parsed", F.lit(0)))
    rows = _once(rows, F.coalesce(usual.cast("array<struct<eid_raw:string,rc_raw:string>>"), _mixed_elements()), "elems")
    reason = (
        F.when(F.col("payload").isNull(), F.lit("MISSING_VALUE"))
        .when(F.col("elems").isNull(), F.lit("MALFORMED_PAYLOAD"))
        .when(F.size("elems") == 0, F.lit("EMPTY_PAYLOAD"))
        .when(F.exists("elems", _malformed), F.lit("MALFORMED_PAYLOAD"))
        .when(F.exists("elems", _missing), F.lit("MISSING_VALUE"))
    )
    return _once(rows.drop("parsed"), reason, "reject_reason")


def parse_rate_payloads(payloads: DataFrame) -> DataFrame:
    """Explode payloads into ``batch_id, submitted_at, pos, employee_id, rate_change, reject_reason``.

    One row per element of every non-empty JSON array, and one row with a
    NULL ``pos`` for every other payload.  ``reject_reason`` is the same on
    all rows of a payload: MISSING_VALUE (NULL payload), MALFORMED_PAYLOAD
    (not JSON or not an array), EMPTY_PAYLOAD, MALFORMED_PAYLOAD (an element
    with a bad id or a non-integer change), MISSING_VALUE (an element without
    one of the two values), else NULL.  Extra keys are ignored.
    """
    exploded = _checked_payloads(payloads).select(
        "batch_id",
        "submitted_at",
        "reject_reason",
        F.posexplode_outer("elems").alias("pos", "e"),
    )
    return exploded.select(
        "batch_id",
        "submitted_at",
        F.col("pos").cast("int").alias("pos"),
        normalise_uuid(F.col("e.eid_raw")).alias("employee_id"),
        _rate_change_int(F.col("e.rc_raw")).alias("rate_change"),
        "reject_reason",
    )


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """``batch_id, submitted_at, reject_reason, payload`` of payloads that cannot be applied."""
    return (
        _checked_payloads(payloads)
        .filter(F.col("reject_reason").isNotNull())
        .select("batch_id", "submitted_at", "reject_reason", "payload")
    )


def accepted_changes(parsed: DataFrame) -> DataFrame:
    """``batch_id, pos, employee_id, rate_change, from_date`` of accepted payloads."""
    return parsed.filter(F.col("reject_reason").isNull()).select(
        "batch_id",
        "pos",
        "employee_id",
        "rate_change",
        F.to_date("submitted_at").alias("from_date"),
    )


STEP_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("rate_change", T.IntegerType()),
        T.StructField("old_rate", T.IntegerType()),
        T.StructField("new_rate", T.IntegerType()),
        T.StructField("floored", T.BooleanType()),
        T.StructField("from_date", T.DateType()),
    ]
)


def known_rate(value) -> int | None:
    """A stored rate as pandas holds it; None if it is null."""
    return None if pd.isna(value) else int(value)


def storable_rate(rate: int | None) -> int | None:
    """The rate, or None if it is too large for the tables."""
    return rate if rate is not None and -_INT_MAX - 1 <= rate <= _INT_MAX else None


def rate_step(rate: int | None, change: int, policy: Policy = CODED) -> tuple[int | None, bool | None]:
    """One rate change: ``(new_rate, floored)``; the delta truncates toward zero.

    As coded the minimum applies to every change; as stated only to cuts.  An unknown rate stays unknown.
    """
    if rate is None:
        return None, None
    prod = rate * change
    delta = prod // 100 if prod >= 0 else -((-prod) // 100)
    candidate = rate + delta
    if candidate < policy.min_rate and (not policy.stated or change < 0):
        return policy.min_rate, True
    return candidate, False


def _fold_partition(policy: Policy):
    def fold(batches):
        last_emp, rate = None, None
        for pdf in batches:
            emps = pdf["employee_id"].tolist()
            changes = pdf["rate_change"].tolist()
            starts = pdf["start_rate"].tolist()
            old, new, floored = [], [], []
            for emp, change, start in zip(emps, changes, starts):
                if emp != last_emp:
                    last_emp, rate = emp, known_rate(start)
                nr, fl = rate_step(rate, int(change), policy)
                old.append(storable_rate(rate))
                new.append(storable_rate(nr))
                floored.append(fl)
                rate = nr
            yield pd.DataFrame(
                {
                    "batch_id": pdf["batch_id"],
                    "pos": pdf["pos"],
                    "employee_id": pdf["employee_id"],
                    "rate_change": pdf["rate_change"],
                    "old_rate": pd.Series(old, dtype="Int32"),
                    "new_rate": pd.Series(new, dtype="Int32"),
                    "floored": pd.Series(floored, dtype="boolean"),
                    "from_date": pdf["from_date"],
                }
            )

    return fold


def fold_rate_changes(
    start_rates: DataFrame, changes: DataFrame, policy: Policy = CODED
) -> DataFrame:
    """Every step of ``changes`` applied in ``(batch_id, pos)`` order from ``start_rates``.

    ``start_rates`` has ``employee_id, rate``; ``changes`` has ``batch_id,
    pos, employee_id, rate_change, from_date``.  Changes naming an employee
    without a start rate are skipped.  Returns ``STEP_SCHEMA`` rows; each
    step's ``new_rate`` is the next step's ``old_rate``.  Both are null where the rate is too large to be stored.
    """
    ship_package(changes.sparkSession)
    known = changes.join(
        start_rates.select("employee_id", F.col("rate").alias("start_rate")), "employee_id"
    )
    ordered = known.repartition("employee_id").sortWithinPartitions(
        "employee_id", "batch_id", "pos"
    )
    return ordered.select(
        "batch_id", "pos", "employee_id", "rate_change", "from_date", "start_rate"
    ).mapInPandas(_fold_partition(policy), STEP_SCHEMA)


def rate_change_steps(
    employees: DataFrame, parsed: DataFrame, policy: Policy = CODED
) -> DataFrame:
    """Every applied step of the accepted payloads, with the rate before and after."""
    return fold_rate_changes(employees, accepted_changes(parsed), policy)


def _with_last_step(employees: DataFrame, steps: DataFrame) -> DataFrame:
    """``employees`` at the rates that the steps left, with their number as ``changes_applied``."""
    last = steps.groupBy("employee_id").agg(
        F.max_by("new_rate", F.struct("batch_id", "pos")).alias("final_rate"),
        F.count(F.lit(1)).cast("int").alias("changes_applied"),
    )
    # The last rate can be null, so it is the count that tells who has steps.
    rate = F.when(F.col("changes_applied").isNull(), F.col("rate")).otherwise(F.col("final_rate"))
    return employees.join(last, "employee_id", "left").withColumns(
        {"rate": rate, "changes_applied": F.coalesce("changes_applied", F.lit(0))}
    )


def final_rates(employees: DataFrame, steps: DataFrame) -> DataFrame:
    """``employee_id, rate, changes_applied``: one row per employee after the steps."""
    return _with_last_step(employees, steps).select("employee_id", "rate", "changes_applied")


def staff_after_steps(employees: DataFrame, steps: DataFrame) -> DataFrame:
    """The staff table, ``employee_id, name, rate``, after the steps."""
    return _with_last_step(employees, steps).select("employee_id", "name", "rate")


def apply_rate_changes(
    employees: DataFrame, parsed: DataFrame, policy: Policy = CODED
) -> DataFrame:
    """Final rate of every employee after all accepted changes."""
    return final_rates(employees, rate_change_steps(employees, parsed, policy))


def rate_change_summary(employees: DataFrame, steps: DataFrame) -> DataFrame:
    """Per employee with steps: counts of steps, raises, cuts, floor hits; start and end rate."""
    order = F.struct("batch_id", "pos")
    return steps.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count(F.when(F.col("rate_change") > 0, 1)).alias("raises"),
        F.count(F.when(F.col("rate_change") < 0, 1)).alias("cuts"),
        F.count(F.when(F.col("floored"), 1)).alias("floored"),
        F.min_by("old_rate", order).alias("start_rate"),
        F.max_by("new_rate", order).alias("end_rate"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    )


# -- indexation ----------------------------------------------------------------


def check_percent(p: int | None) -> None:
    """Indexation needs a positive whole percentage."""
    if p is None or p <= 0:
        raise ValueError("NON_POSITIVE_PERCENT")


def _rate_stats(employees: DataFrame) -> DataFrame:
    # One row, so broadcasting it is always safe.
    return employees.agg(
        F.sum("rate").cast("decimal(38,0)").alias("rate_sum"),
        F.count("rate").cast("decimal(38,0)").alias("staff"),
    )


def index_rates(employees: DataFrame, p: int, policy: Policy = CODED) -> DataFrame:
    """``employee_id, old_rate, new_rate, below_mean`` after indexation by ``p`` percent.

    As coded: the mean is rounded half up to an integer, and the raise is
    ``r + trunc(r * q / 100)`` with ``q = p + 2`` below the mean.  As stated:
    the exact mean is compared and ``r * (100 + q) / 100`` is rounded half up.
    A new rate too large to be stored is null.
    """
    check_percent(p)
    stats = F.broadcast(_rate_stats(employees))
    r = F.col("rate")
    if policy.stated:
        below = r.cast("decimal(38,0)") * F.col("staff") < F.col("rate_sum")
    else:
        mean = floor_div(2 * F.col("rate_sum") + F.col("staff"), 2 * F.col("staff"))
        below = r < mean
    q = F.when(below, F.lit(p + policy.below_mean_extra)).otherwise(F.lit(p))
    if policy.stated:
        new = F.round(r.cast("decimal(20,0)") * (F.lit(100) + q) / F.lit(100), 0)
    else:
        new = r.cast("bigint") + trunc_div(r.cast("bigint") * q, 100)
    return employees.crossJoin(stats).select(
        "employee_id",
        r.alias("old_rate"),
        new.try_cast("int").alias("new_rate"),
        below.alias("below_mean"),
    )


def indexation_preview(employees: DataFrame, p: int, policy: Policy = CODED) -> DataFrame:
    """One row: staff, the rounded mean, how many are below it, rate totals before and after."""
    check_percent(p)
    stats = _rate_stats(employees).select(
        F.col("staff").cast("bigint").alias("staff"),
        floor_div(2 * F.col("rate_sum") + F.col("staff"), 2 * F.col("staff"))
        .cast("int")
        .alias("mean_rate"),
    )
    indexed = index_rates(employees, p, policy).agg(
        F.count(F.when(F.col("below_mean"), 1)).alias("below_mean"),
        F.sum("old_rate").cast("bigint").alias("total_before"),
        F.sum("new_rate").cast("bigint").alias("total_after"),
    )
    return stats.crossJoin(indexed).select(
        "staff", "mean_rate", "below_mean", "total_before", "total_after"
    )


def scale_rates(employees: DataFrame, factor: Decimal, where: Column | None = None) -> DataFrame:
    """``employee_id, old_rate, new_rate``: chosen rates times ``factor``, rounded half away from zero; null if too large."""
    scaled = F.round(F.col("rate").cast("decimal(20,0)") * F.lit(Decimal(factor)), 0).try_cast("int")
    if where is not None:
        scaled = F.when(where, scaled).otherwise(F.col("rate"))
    return employees.select("employee_id", F.col("rate").alias("old_rate"), scaled.alias("new_rate"))
