"""Loading of the tariff, cap and floor rule tables and the sector dimension.

The rule files are kept by hand, so nothing about them is trusted: keys may repeat
and values may be empty or written in another notation. `load_rules` types every
rule, refuses the whole set when any key repeats or any value is malformed, and
records the row counts it saw, which bound the size of each broadcast lookup.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.functions.money import (
    MONEY_TYPE,
    RATE_TYPE,
    int_text_is_valid,
    money_text_is_valid,
    parse_int_text,
    parse_money,
    parse_money_lenient,
    parse_percent,
    parse_percent_lenient,
    percent_text_is_valid,
)
from chargeflow.functions.text import sector_key, strip_blanks

# Lookups with at most this many rows are broadcast; larger ones are shuffle-joined.
DEFAULT_MAX_BROADCAST_ROWS = 200_000
# How many offending rules an error message lists.
_REPORTED_PROBLEMS = 20


class RuleError(ValueError):
    """The rule tables cannot be used: a key repeats or a value is malformed."""


@dataclass(frozen=True)
class RuleSet:
    """Typed rules and the sector dimension, with their validated row counts.

    tariffs: sector, sector_key, stratum int (null for any stratum), rate decimal(7,2)
    caps:    year int, sector, sector_key, cap_amount decimal(18,2)
    floors:  year int, floor_amount decimal(18,2)
    sectors: sector_id int, sector_name, sector_key
    In compat sets rate, cap_amount and floor_amount are doubles widened from floats.
    """

    tariffs: DataFrame
    caps: DataFrame
    floors: DataFrame
    sectors: DataFrame
    sizes: dict = field(default_factory=dict)
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS

    def lookup(self, name: str, df: DataFrame) -> DataFrame:
        """`df` (derived from rule table `name`) marked for broadcast when its
        counted size allows; otherwise left for a shuffle join."""
        size = self.sizes.get(name)
        if size is not None and size <= self.max_broadcast_rows:
            return F.broadcast(df)
        return df

    def one_per_key(self) -> RuleSet:
        """The rules with one row per key, for reports that ask only whether a rule exists.

        Of repeated keys the largest value stays, which is null only if all are.
        """
        return replace(
            self,
            tariffs=self.tariffs.groupBy("sector_key", "stratum").agg(F.min("sector").alias("sector"), F.max("rate").alias("rate")),
            caps=self.caps.groupBy("year", "sector_key").agg(F.min("sector").alias("sector"), F.max("cap_amount").alias("cap_amount")),
            floors=self.floors.groupBy("year").agg(F.max("floor_amount").alias("floor_amount")),
            sectors=self.sectors.groupBy("sector_key").agg(F.min("sector_id").alias("sector_id"), F.min("sector_name").alias("sector_name")),
        )


def typed_tariffs(tariff_rules: DataFrame) -> DataFrame:
    """Tariff rules with blank-stripped sector, its key, integer stratum and rate."""
    return tariff_rules.select(
        strip_blanks("sector").alias("sector"),
        sector_key("sector").alias("sector_key"),
        parse_int_text("stratum").alias("stratum"),
        parse_percent("rate_text").alias("rate"),
        F.col("stratum").alias("stratum_text"),
        F.col("rate_text"),
    )


def typed_caps(cap_rules: DataFrame) -> DataFrame:
    """Cap rules with integer year, sector key and amount."""
    return cap_rules.select(
        parse_int_text("year").alias("year"),
        strip_blanks("sector").alias("sector"),
        sector_key("sector").alias("sector_key"),
        parse_money("cap_text").alias("cap_amount"),
        F.col("year").alias("year_text"),
        F.col("cap_text"),
    )


def typed_floors(floor_rules: DataFrame) -> DataFrame:
    """Floor rules with integer year and amount."""
    return floor_rules.select(
        parse_int_text("year").alias("year"),
        parse_money("floor_text").alias("floor_amount"),
        F.col("year").alias("year_text"),
        F.col("floor_text"),
    )


def typed_sectors(sectors: DataFrame) -> DataFrame:
    """The sector dimension with the matching key of each name."""
    return sectors.select(
        F.col("sector_id").cast("int").alias("sector_id"),
        F.col("sector_name"),
        sector_key("sector_name").alias("sector_key"),
    )


def rule_rows(tariffs: DataFrame, caps: DataFrame, floors: DataFrame) -> DataFrame:
    """All typed rules in one table: kind, sector, stratum, year, value."""
    value = "value"
    return (
        tariffs.select(
            F.lit("tariff").alias("kind"),
            "sector",
            "stratum",
            F.lit(None).cast("int").alias("year"),
            F.col("rate").cast(MONEY_TYPE).alias(value),
        )
        .unionByName(
            caps.select(
                F.lit("cap").alias("kind"),
                "sector",
                F.lit(None).cast("int").alias("stratum"),
                "year",
                F.col("cap_amount").alias(value),
            )
        )
        .unionByName(
            floors.select(
                F.lit("floor").alias("kind"),
                F.lit(None).cast("string").alias("sector"),
                F.lit(None).cast("int").alias("stratum"),
                "year",
                F.col("floor_amount").alias(value),
            )
        )
    )


def _row_problem(checks: list[tuple[F.Column, str, F.Column]]) -> tuple[F.Column, F.Column]:
    """The first failing check of a row, as (problem, offending text)."""
    problem, detail = F.lit(None).cast("string"), F.lit(None).cast("string")
    for cond, name, text in reversed(checks):
        problem = F.when(cond, F.lit(name)).otherwise(problem)
        detail = F.when(cond, text.cast("string")).otherwise(detail)
    return problem, detail


def _not(valid: F.Column) -> F.Column:
    return ~F.coalesce(valid, F.lit(False))


def rule_keys(tariffs: DataFrame, caps: DataFrame, floors: DataFrame, sectors: DataFrame) -> DataFrame:
    """Every rule and sector row as (kind, key_text, key_a, key_b, problem, detail)."""

    def rows(df, kind, key_text, key_a, key_b, checks):
        problem, detail = _row_problem(checks)
        return df.select(
            F.lit(kind).alias("kind"),
            key_text.cast("string").alias("key_text"),
            key_a.cast("int").alias("key_a"),
            key_b.cast("int").alias("key_b"),
            problem.alias("problem"),
            detail.alias("detail"),
        )

    no_int = F.lit(None).cast("int")
    malformed_year = F.col("year_text").isNotNull() & _not(int_text_is_valid("year_text"))
    return (
        rows(tariffs, "tariffs", F.col("sector_key"), F.col("stratum"), no_int, [
            (_not(percent_text_is_valid("rate_text")), "malformed rate", F.col("rate_text")),
            (F.col("rate").isNull(), "rate out of range", F.col("rate_text")),
            (F.col("stratum_text").isNotNull() & _not(int_text_is_valid("stratum_text")), "malformed stratum",
             F.col("stratum_text")),
        ])
        .unionByName(rows(caps, "caps", F.col("sector_key"), F.col("year"), no_int, [
            (_not(money_text_is_valid("cap_text")), "malformed cap", F.col("cap_text")),
            (malformed_year, "malformed year", F.col("year_text")),
        ]))
        .unionByName(rows(floors, "floors", F.lit(None).cast("string"), F.col("year"), no_int, [
            (_not(money_text_is_valid("floor_text")), "malformed floor", F.col("floor_text")),
            (malformed_year, "malformed year", F.col("year_text")),
        ]))
        .unionByName(rows(sectors, "sectors", F.col("sector_key"), no_int, no_int, [
            (F.col("sector_id").isNull(), "missing sector id", F.col("sector_name")),
        ]))
        .unionByName(rows(sectors, "sector_ids", F.lit(None).cast("string"), F.col("sector_id"), no_int, []))
    )


def rule_problems(tariffs: DataFrame, caps: DataFrame, floors: DataFrame, sectors: DataFrame) -> DataFrame:
    """One row per problem: kind, problem, detail. Empty when the rules are usable."""
    keys = rule_keys(tariffs, caps, floors, sectors)
    return _problems(keys.groupBy("kind", "key_text", "key_a", "key_b").agg(
        F.count(F.lit(1)).alias("n"), F.max("problem").alias("problem"), F.max("detail").alias("detail")
    ))


def _problems(per_key: DataFrame) -> DataFrame:
    repeated = per_key.where(F.col("n") > 1).select(
        "kind", F.lit("repeated key").alias("problem"),
        F.to_json(F.struct("key_text", "key_a", "key_b")).alias("detail"),
    )
    malformed = per_key.where(F.col("problem").isNotNull()).select("kind", "problem", "detail")
    return repeated.unionByName(malformed)


ALL_KINDS = ("tariffs", "caps", "floors", "sectors")


def _check(keys: DataFrame, kinds: list[str], strict: bool, checked: tuple[str, ...] = ALL_KINDS) -> dict[str, int]:
    """Raise RuleError listing the first problems of the checked kinds (strict
    only); return the row counts of all kinds.

    Problems and counts come from one small job over the union of the tables.
    """
    per_key = keys.groupBy("kind", "key_text", "key_a", "key_b").agg(
        F.count(F.lit(1)).alias("n"), F.max("problem").alias("problem"), F.max("detail").alias("detail")
    )
    counts = per_key.groupBy("kind").agg(F.sum("n").alias("n")).select(
        F.lit(1).alias("_order"), "kind", F.lit("rows").alias("problem"), F.col("n").cast("string").alias("detail")
    )
    checked_kinds = list(checked) + (["sector_ids"] if "sectors" in checked else [])
    found = (
        _problems(per_key.where(F.col("kind").isin(checked_kinds))).select(
            F.lit(0).alias("_order"), "kind", "problem", "detail")
        if strict else None
    )
    union = counts if found is None else found.unionByName(counts)
    rows = union.orderBy("_order").limit(_REPORTED_PROBLEMS + len(kinds) + 1).collect()
    problems = [r for r in rows if r["_order"] == 0]
    if problems:
        listed = "; ".join(f"{p['kind']}: {p['problem']} {p['detail']}" for p in problems[:_REPORTED_PROBLEMS])
        raise RuleError(f"rule tables refused: {listed}")
    got = {r["kind"]: int(r["detail"]) for r in rows if r["_order"] == 1}
    return {k: got.get(k, 0) for k in kinds}


def validate_rules(tariffs: DataFrame, caps: DataFrame, floors: DataFrame, sectors: DataFrame,
                   checked: tuple[str, ...] = ALL_KINDS) -> dict[str, int]:
    """Raise RuleError listing the first problems of the checked tables, if any;
    return the row counts of all four."""
    keys = rule_keys(tariffs, caps, floors, sectors)
    return _check(keys, list(ALL_KINDS), strict=True, checked=checked)


def load_rules(
    tariff_rules: DataFrame,
    cap_rules: DataFrame,
    floor_rules: DataFrame,
    sectors: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    checked: tuple[str, ...] = ALL_KINDS,
) -> RuleSet:
    """Type and validate the rules; raise RuleError when they cannot be trusted.

    `checked` names the tables a job relies on (tariffs, caps, floors, sectors);
    only those are refused on repeated keys or malformed values.
    """
    tariffs = typed_tariffs(tariff_rules)
    caps = typed_caps(cap_rules)
    floors = typed_floors(floor_rules)
    dim = typed_sectors(sectors)
    sizes = validate_rules(tariffs, caps, floors, dim, checked)
    return RuleSet(
        tariffs=tariffs.select("sector", "sector_key", "stratum", "rate"),
        caps=caps.select("year", "sector", "sector_key", "cap_amount"),
        floors=floors.select("year", "floor_amount"),
        sectors=dim,
        sizes=sizes,
        max_broadcast_rows=max_broadcast_rows,
    )


def _single(col):
    """A decimal held in single precision, then widened back to double."""
    return col.cast("float").cast("double")


def load_compat_rules(
    tariff_rules: DataFrame,
    cap_rules: DataFrame,
    floor_rules: DataFrame,
    sectors: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> RuleSet:
    """The rules as the original job used them.

    Values are parsed leniently (a malformed value becomes null) and held in single
    precision; only spaces are trimmed from tariff sectors and cap sectors are kept
    as delivered. Keys are not checked, so a repeated key repeats readings.
    """
    tariffs = tariff_rules.select(
        F.trim("sector").alias("sector"),
        F.lower(F.trim("sector")).alias("sector_key"),
        F.trim("stratum").try_cast("int").alias("stratum"),
        _single(parse_percent_lenient("rate_text")).alias("rate"),
    )
    caps = cap_rules.select(
        F.trim("year").try_cast("int").alias("year"),
        F.col("sector"),
        F.col("sector").alias("sector_key"),
        _single(parse_money_lenient("cap_text")).alias("cap_amount"),
    )
    floors = floor_rules.select(
        F.trim("year").try_cast("int").alias("year"),
        _single(parse_money_lenient("floor_text")).alias("floor_amount"),
    )
    dim = sectors.select(
        F.col("sector_id").cast("int").alias("sector_id"),
        "sector_name",
        F.col("sector_name").alias("sector_key"),
    )
    no_int = F.lit(None).cast("int")
    keys = (
        tariffs.select(F.lit("tariffs").alias("kind"), F.col("sector_key").alias("key_text"), F.col("stratum").alias("key_a"))
        .unionByName(caps.select(F.lit("caps").alias("kind"), F.col("sector").alias("key_text"), F.col("year").alias("key_a")))
        .unionByName(floors.select(F.lit("floors").alias("kind"), F.lit(None).cast("string").alias("key_text"), F.col("year").alias("key_a")))
        .unionByName(dim.select(F.lit("sectors").alias("kind"), F.col("sector_key").alias("key_text"), no_int.alias("key_a")))
        .select("kind", "key_text", "key_a", no_int.alias("key_b"),
                F.lit(None).cast("string").alias("problem"), F.lit(None).cast("string").alias("detail"))
    )
    sizes = _check(keys, ["tariffs", "caps", "floors", "sectors"], strict=False)
    return RuleSet(tariffs, caps, floors, dim, sizes, max_broadcast_rows)


__all__ = [
    "ALL_KINDS",
    "DEFAULT_MAX_BROADCAST_ROWS",
    "MONEY_TYPE",
    "RATE_TYPE",
    "RuleError",
    "RuleSet",
    "load_compat_rules",
    "load_rules",
    "read_rule_file",
    "read_rule_files",
    "rule_problems",
    "rule_rows",
    "typed_caps",
    "typed_floors",
    "typed_sectors",
    "typed_tariffs",
    "validate_rules",
]


# Columns of the three rule files, in file order, as the rule loader names them.
TARIFF_FILE_COLUMNS = ["sector", "stratum", "rate_text"]
CAP_FILE_COLUMNS = ["year", "sector", "cap_text"]
FLOOR_FILE_COLUMNS = ["year", "floor_text"]


def read_rule_file(spark, path: str, columns: list[str]) -> DataFrame:
    """A comma-separated rule file with a header, every column read as text.

    Columns are taken by position and named `columns`, whatever the header says;
    quoted fields keep their commas, and an empty field is null.
    """
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_rule_files(spark, tariffs: str, caps: str, floors: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The tariff, cap and floor files as text tables ready for load_rules."""
    return (
        read_rule_file(spark, tariffs, TARIFF_FILE_COLUMNS),
        read_rule_file(spark, caps, CAP_FILE_COLUMNS),
        read_rule_file(spark, floors, FLOOR_FILE_COLUMNS),
    )
