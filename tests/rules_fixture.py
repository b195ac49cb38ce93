"""Rule tables made up for tests, in the delivered text notation."""

from decimal import Decimal

TARIFFS = [
    ("Comercial", None, "1,7%"), ("Industrial", None, "1,7%"), ("Oficial", None, "1,0%"),
    ("Especial", None, "1,7%"), ("Otros", None, "1,7%"),
    ("Residencial", "0", "0,0%"), ("Residencial", "1", "0,0%"), ("Residencial", "2", "0,0%"),
    ("Residencial", "3", "0,0%"), ("Residencial", "4", "1,0%"), ("Residencial", "5", "2,0%"),
    ("Residencial", "6", "2,0%"),
]
SECTORS = [(1, "Comercial"), (2, "Industrial"), (3, "Oficial"), (4, "Especial"), (5, "Otros"), (6, "Residencial")]


def locale_money(value: Decimal) -> str:
    """1234567.5 as '1.234.567,50'."""
    return f"{value:,.2f}".replace(",", "#").replace(".", ",").replace("#", ".")


def caps():
    rows = []
    for year in range(1995, 2001):
        rows.append((str(year), "Industrial", locale_money(Decimal("250000.10") + 1000 * (year - 1995))))
        rows.append((str(year), "Comercial", locale_money(Decimal("200000.00") + 1000 * (year - 1995))))
    return rows


def floors():
    return [(str(year), locale_money(Decimal("2120.60") + 100 * (year - 1995))) for year in range(1995, 2000)]


def rule_frames(spark, tariffs=None, cap_rows=None, floor_rows=None, sectors=None):
    t = spark.createDataFrame(tariffs or TARIFFS, "sector string, stratum string, rate_text string")
    c = spark.createDataFrame(cap_rows if cap_rows is not None else caps(), "year string, sector string, cap_text string")
    f = spark.createDataFrame(floor_rows if floor_rows is not None else floors(), "year string, floor_text string")
    s = spark.createDataFrame(sectors or SECTORS, "sector_id int, sector_name string")
    return t, c, f, s
