"""Column expressions used by the operators; none needs a Python UDF."""

from chargeflow.functions.text import sector_key, strip_blanks
from chargeflow.functions.money import (
    int_text_is_valid,
    money_text_is_valid,
    parse_int_text,
    parse_money,
    parse_money_lenient,
    parse_percent,
    parse_percent_lenient,
    percent_text_is_valid,
)
from chargeflow.functions.charges import (
    apply_cap,
    apply_floor,
    at_cents,
    compat_charge,
    percent_of,
    utc_day_start,
    utc_year,
)

__all__ = [
    "apply_cap",
    "apply_floor",
    "at_cents",
    "compat_charge",
    "int_text_is_valid",
    "money_text_is_valid",
    "parse_int_text",
    "parse_money",
    "parse_money_lenient",
    "parse_percent",
    "parse_percent_lenient",
    "percent_of",
    "percent_text_is_valid",
    "sector_key",
    "strip_blanks",
    "utc_day_start",
    "utc_year",
]
