"""Parsing of rule values written in the `1.234.567,89` and `1,25%` notations.

The strict parsers return null for anything outside the notation, so a rule loader
can count the malformed values and refuse the table; the lenient ones reproduce the
original job, which stripped characters and cast whatever was left.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(7,2)"

_INT_PATTERN = r"^-?[0-9]+$"


def _money_pattern(group: str, decimal: str) -> str:
    """Optional sign, digits in groups of three separated by `group` (or no groups),
    then optionally `decimal` and decimals."""
    g, d = re.escape(group), re.escape(decimal)
    return rf"^-?([0-9]{{1,3}}({g}[0-9]{{3}})+|[0-9]+)({d}[0-9]+)?$"


def _percent_pattern(decimal: str) -> str:
    """Optional sign, digits, optionally `decimal` and decimals, optional percent sign."""
    return rf"^-?[0-9]+({re.escape(decimal)}[0-9]+)?%?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _unquoted(col: Column | str) -> Column:
    """The text without literal double quotes and surrounding spaces."""
    return F.trim(F.translate(_c(col), '"', ""))


def money_text_is_valid(col: Column | str, group: str = ".", decimal: str = ",") -> Column:
    """True when the text is money in the given notation, by default `1.234,56`."""
    return _unquoted(col).rlike(_money_pattern(group, decimal))


def percent_text_is_valid(col: Column | str, decimal: str = ",") -> Column:
    """True when the text is a percentage with the given decimal mark, like `1,25%`."""
    return _unquoted(col).rlike(_percent_pattern(decimal))


def int_text_is_valid(col: Column | str) -> Column:
    """True when the text is an integer, quotes and spaces aside."""
    return _unquoted(col).rlike(_INT_PATTERN)


def parse_money_lenient(col: Column | str, group: str = ".", decimal: str = ",") -> Column:
    """Quotes and every group mark removed, the decimal mark read as the decimal
    point, at cents. Text that does not parse gives null."""
    cleaned = _unquoted(col)
    if group:
        cleaned = F.translate(cleaned, group, "")
    if decimal != ".":
        cleaned = F.translate(cleaned, decimal, ".")
    return _try_cast(cleaned, MONEY_TYPE)


def parse_money(col: Column | str, group: str = ".", decimal: str = ",") -> Column:
    """Money in `1.234.567,89` notation (or the given marks) as decimal(18,2);
    null unless well formed."""
    return F.when(money_text_is_valid(col, group, decimal), parse_money_lenient(col, group, decimal))


def parse_percent_lenient(col: Column | str, decimal: str = ",") -> Column:
    """Percent sign and quotes removed, the decimal mark read as the decimal point,
    at cents. The result stays in percentage points: `1,7%` is 1.70, not 0.017."""
    cleaned = F.translate(_unquoted(col), "%", "")
    if decimal != ".":
        cleaned = F.translate(cleaned, decimal, ".")
    return _try_cast(cleaned, RATE_TYPE)


def parse_percent(col: Column | str, decimal: str = ",") -> Column:
    """A `1,25%` percentage (or with the given decimal mark) as decimal(7,2)
    points; null unless well formed."""
    return F.when(percent_text_is_valid(col, decimal), parse_percent_lenient(col, decimal))


def parse_int_text(col: Column | str) -> Column:
    """An integer written as text; null unless well formed."""
    return F.when(int_text_is_valid(col), _try_cast(_unquoted(col), "int"))


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)
