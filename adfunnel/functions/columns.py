"""Column expressions shared by every funnel stage.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adfunnel.config import (
    AD_FORMAT_GROUPS,
    ASIA_PACIFIC_COUNTRIES,
    DEFAULT_AD_FORMAT,
    MICROS_PER_UNIT,
    NAMED_COUNTRIES,
    Experiment,
)

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_label(epoch_ms: Column | str) -> Column:
    """UTC hour of an epoch-millisecond time as ``yyyy-MM-ddTHH:00:00Z``.

    Built from integer arithmetic (day number and hour of day) so that the
    label never depends on the session time zone or on daylight saving.
    NULL in, NULL out.
    """
    ms = col_or(epoch_ms)
    ms_of_day = F.pmod(ms, F.lit(MS_PER_DAY))
    day = ((ms - ms_of_day) / F.lit(MS_PER_DAY)).cast("int")
    hour = (ms_of_day / F.lit(MS_PER_HOUR)).cast("int")
    return F.concat(
        F.date_from_unix_date(day).cast("string"),
        F.lit("T"),
        F.lpad(hour.cast("string"), 2, "0"),
        F.lit(":00:00Z"),
    )


def hour_number(epoch_ms: Column | str) -> Column:
    """Hours since the epoch of an epoch-millisecond time (floor)."""
    ms = col_or(epoch_ms)
    return ((ms - F.pmod(ms, F.lit(MS_PER_HOUR))) / F.lit(MS_PER_HOUR)).cast("long")


def label_of_hour(hour: Column | str) -> Column:
    """The ``yyyy-MM-ddTHH:00:00Z`` label of an hour number (NULL stays NULL).

    Aggregations group on the number and format the label afterwards, so the
    string is built once per output row instead of once per log row."""
    return hour_label(col_or(hour) * F.lit(MS_PER_HOUR))


def day_of_label(label: Column | str) -> Column:
    """Calendar day of an hour label (or of a ``yyyy-MM-dd`` day label) as a date."""
    return F.to_date(F.substring(col_or(label), 1, 10))


def country_group(country: Column | str) -> Column:
    """Reporting country group; case-sensitive, NULL goes to 'others'."""
    c = col_or(country)
    return (
        F.when(c.isin(*ASIA_PACIFIC_COUNTRIES), F.lit("asia pacific"))
        .when(c.isin(*NAMED_COUNTRIES), c)
        .otherwise(F.lit("others"))
    )


def ad_format_group(fmt: Column | str) -> Column:
    """Reporting ad-format group; case-sensitive, NULL goes to the default."""
    f = col_or(fmt)
    out = None
    for raw, group in AD_FORMAT_GROUPS:
        cond = f == F.lit(raw)
        out = F.when(cond, F.lit(group)) if out is None else out.when(cond, F.lit(group))
    return out.otherwise(F.lit(DEFAULT_AD_FORMAT))


def spend_arm(ids: Column | str, exp: Experiment, treatment_label: str | None = None) -> Column:
    """Arm of the winning spend group: control wins when both arm ids occur."""
    arr = col_or(ids)
    return (
        F.when(F.array_contains(arr, F.lit(exp.control_id)), F.lit(exp.control_label))
        .when(F.array_contains(arr, F.lit(exp.treatment_id)),
              F.lit(treatment_label or exp.treatment_label))
        .otherwise(F.lit(exp.no_arm_label))
    )


def bool_text(flag: Column | str) -> Column:
    """A boolean flag as 'true', 'false' or NULL."""
    return col_or(flag).cast("string")


def first_slot_payout(slots: Column | str) -> Column:
    """Payout terms of the first ad slot (1-based); NULL for a NULL or empty array."""
    return F.try_element_at(col_or(slots), F.lit(1)).getField("payout")


def net_revenue(exchange: Column | str, slots: Column | str, spend: Column | str,
                mediation: Column | str, house_exchange: str) -> Column:
    """Spend minus the publisher payout on the house exchange, per impression.

    Only the first slot's payout terms count. Other exchanges, unknown or
    missing payout types give 0; a NULL operand in a matching rule gives NULL.
    The flat CPM is divided by 1000 with integer truncation.
    """
    payout = first_slot_payout(slots)
    ptype = payout.getField("payout_type")
    cpm = payout.getField("publisher_flat_cpm_micros")
    share = payout.getField("publisher_revenue_share")
    house = col_or(exchange) == F.lit(house_exchange)
    sp = col_or(spend)
    flat = (sp - int_div(cpm, 1000)).cast("double")
    return (
        F.when(house & (ptype == F.lit("FLAT_CPM")), flat)
        .when(house & (ptype == F.lit("REVENUE_SHARE")), sp * (F.lit(1.0) - share))
        .when(house & (ptype == F.lit("HEADER_BIDDING")), (sp - col_or(mediation)).cast("double"))
        .otherwise(F.lit(0.0))
    )


def int_div(value: Column, divisor: int) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    d = F.lit(divisor)
    return ((value - value % d) / d).cast("long")


def cap_value(x: Column | str, cap: float | int) -> Column:
    """``x`` limited to ``cap`` from above; NULL stays NULL (never the cap)."""
    v = col_or(x)
    return F.when(v > F.lit(cap), F.lit(cap)).otherwise(v)


def capped_micros(revenue_micros: Column | str, cap_micros: int) -> Column:
    return cap_value(revenue_micros, cap_micros).cast("long")


def squared_capped_units(revenue_micros: Column | str, cap_micros: int) -> Column:
    """Square of the capped value in currency units (not micros)."""
    units = col_or(revenue_micros).cast("double") / F.lit(float(MICROS_PER_UNIT))
    capped = cap_value(units, cap_micros / MICROS_PER_UNIT)
    return F.pow(capped, F.lit(2.0))


def in_window(event_ms: Column | str, impression_ms: Column | str, window_ms: int) -> Column:
    """Event strictly less than ``window_ms`` after its impression.

    No lower bound: events before their impression count. A NULL time gives
    NULL, which every caller treats as outside the window.
    """
    return (col_or(event_ms) - col_or(impression_ms)) < F.lit(window_ms)


def sum_or_zero(c: Column | str) -> Column:
    """SUM that gives 0 instead of NULL when nothing non-NULL is summed."""
    return F.coalesce(F.sum(col_or(c)), F.lit(0))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when the divisor is 0 or NULL."""
    d = col_or(den).cast("double")
    return F.when(d != F.lit(0.0), col_or(num).cast("double") / d)
