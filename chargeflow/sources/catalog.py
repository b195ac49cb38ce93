"""The star schema as Spark SQL tables: a sector dimension and the fact table.

Tables are parquet folders registered in the session catalog with CREATE TABLE IF
NOT EXISTS, so a later session finds the same data at the same location. Saved
SQL files are run in order with their named markers filled in.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from importlib import resources

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The six sectors of the dimension, by id.
SECTOR_ROWS = [
    (1, "Comercial"),
    (2, "Industrial"),
    (3, "Oficial"),
    (4, "Especial"),
    (5, "Otros"),
    (6, "Residencial"),
]

STAR_SCRIPTS = ["create_dim_sectors.sql", "create_fact_consumptions.sql"]
SUMMARY_SCRIPT = "charge_summary.sql"


@dataclass(frozen=True)
class StarSchema:
    """Names and folders of the dimension and fact tables.

    Table names carry a short hash of the folder, so two star schemas in one
    session never resolve to each other's tables.
    """

    root: str
    namespace: str = "consumptions"

    @property
    def _prefix(self) -> str:
        digest = hashlib.sha1(self.root.encode("utf-8")).hexdigest()[:10]
        return f"{self.namespace}_{digest}"

    @property
    def dim_table(self) -> str:
        return f"{self._prefix}_dim_sectors"

    @property
    def fact_table(self) -> str:
        return f"{self._prefix}_fact_consumptions"

    @property
    def dim_location(self) -> str:
        return f"{self.root}/dim_sectors"

    @property
    def fact_location(self) -> str:
        return f"{self.root}/fact_consumptions"

    def values(self) -> dict[str, str]:
        return {
            "dim_table": self.dim_table,
            "fact_table": self.fact_table,
            "dim_location": self.dim_location,
            "fact_location": self.fact_location,
        }


def script_text(name: str) -> str:
    """A SQL file shipped with the package."""
    return resources.files("chargeflow.sql").joinpath(name).read_text()


def run_sql(spark: SparkSession, texts: list[str], values: dict[str, str] | None = None) -> DataFrame | None:
    """Run scripts in order; returns the result of the last statement.

    A script is one statement, several separated by semicolons, or a BEGIN ... END block.
    Spark's own parser tells them apart. `values` fill named markers such as :fact_table.
    """
    result = None
    for text in texts:
        for begin, end in ("", ""), ("BEGIN\n", "\nEND"), ("BEGIN\n", "\n;\nEND"):
            try:
                result = spark.sql(begin + text + end, args=values)
                break
            except ParseException as error:  # nothing has run yet
                failure = error
        else:
            raise failure
    return result


def run_sql_files(spark: SparkSession, paths: list[str], values: dict[str, str] | None = None) -> DataFrame | None:
    """Run saved SQL files, in the order given, from any storage that Spark can read."""
    return run_sql(spark, [spark.read.text(path, wholetext=True).first()["value"] for path in paths], values)


def ensure_star_tables(spark: SparkSession, star: StarSchema) -> None:
    """Create the dimension and fact tables if absent."""
    run_sql(spark, [script_text(s) for s in STAR_SCRIPTS], star.values())


def seed_if_empty(spark: SparkSession, dim_table: str, rows: list[tuple[int, str]] | None = None) -> bool:
    """Insert the six sectors only into an empty dimension; True if it inserted."""
    if not spark.table(dim_table).isEmpty():
        return False
    seed = spark.createDataFrame(rows or SECTOR_ROWS, "sector_id int, sector_name string")
    seed.write.insertInto(dim_table)
    return True


def replace_table_rows(df: DataFrame, table: str) -> None:
    """Replace a catalog table's rows with df, matched by column name."""
    target = df.sparkSession.table(table)
    df.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns]).write.insertInto(table, overwrite=True)


def summary_report(spark: SparkSession, star: StarSchema) -> DataFrame:
    """The saved summary query over the fact table."""
    return run_sql(spark, [script_text(SUMMARY_SCRIPT)], star.values())
