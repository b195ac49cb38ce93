"""Charge arithmetic.

Exact rules work in decimals: consumption at cents, rate in percentage points,
halves rounded away from zero. The compat expression reproduces the original job's
double-precision arithmetic, including its treatment of a missing floor.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeflow.functions.money import MONEY_TYPE

_ONE_PERCENT = Decimal("0.01")
MICROS_PER_DAY = 86_400_000_000


def at_cents(amount: Column) -> Column:
    """An amount as decimal(18,2), halves away from zero; null if it does not fit."""
    return amount.try_cast(MONEY_TYPE)


def percent_of(amount: Column, rate: Column) -> Column:
    """amount x rate / 100 at cents, halves away from zero; null if either is null."""
    return F.round(amount * rate * F.lit(_ONE_PERCENT), 2).try_cast(MONEY_TYPE)


def apply_cap(charge: Column, cap: Column) -> Column:
    """The lesser of charge and cap. A null cap is no cap; a null charge stays null."""
    return F.when(charge.isNotNull(), F.least(charge, cap))


def apply_floor(charge: Column, floor: Column) -> Column:
    """The greater of charge and floor. A null floor is no floor; null stays null."""
    return F.when(charge.isNotNull(), F.greatest(charge, floor))


def compat_charge(consumption: Column, rate: Column, cap: Column, floor: Column) -> Column:
    """The original job's charge, in doubles.

    raw is consumption x rate / 100 rounded to cents. A year without a floor returns
    raw and ignores the cap. Otherwise the cap applies when raw reaches it, and the
    floor applies unless the capped value reaches it, so a null raw becomes the floor.
    """
    raw = F.round(consumption * rate / 100, 2)
    capped = F.when(cap.isNull(), raw).otherwise(F.when(raw >= cap, cap).otherwise(raw))
    bounded = F.when(floor.isNull(), raw).otherwise(
        F.when(capped >= floor, capped).otherwise(floor)
    )
    return F.round(bounded, 2)


def utc_year(ts: Column) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int")))


def utc_day_start(ts: Column) -> Column:
    """First instant of the timestamp's UTC calendar day."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_DAY) * MICROS_PER_DAY)


def utc_month_start(ts: Column) -> Column:
    """First day of the timestamp's UTC calendar month, as a date."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int")), "month")
