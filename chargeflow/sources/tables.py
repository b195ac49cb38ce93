"""Access to the tables of one data folder, one parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.sources.rules import ALL_KINDS, RuleSet, load_compat_rules, load_rules

READINGS = "readings"
FACTS = "consumption_facts"
TARIFF_RULES = "tariff_rules"
CAP_RULES = "cap_rules"
FLOOR_RULES = "floor_rules"
SECTORS = "sectors"
# Before the names of the three rule tables: a rule set that is not yet in force.
PROPOSED = "proposed_"

ROW_REF = "row_ref"

# Validated rule sets of this process, by application, folder, mode and file stamps.
_RULE_SETS: dict[tuple, RuleSet] = {}


def table_path(root: str, name: str) -> str:
    """The parquet dataset of table `name` under `root`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def with_row_ref(df: DataFrame) -> DataFrame:
    """Add `row_ref`, a unique and repeatable identity of each physical row.

    For a file scan it is the file path and the row's index in that file, so exact
    copies of a delivered line stay distinguishable and every recomputation gives
    the same value. Other inputs fall back to a generated id.
    """
    if ROW_REF in df.columns:
        return df
    try:
        return df.withColumn(
            ROW_REF,
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.row_index").alias("index"),
            ),
        )
    except Exception:
        return df.withColumn(
            ROW_REF,
            F.struct(F.lit("").alias("file"), F.monotonically_increasing_id().alias("index")),
        )


class Tables:
    """The readings, fact, rule and dimension tables stored under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def readings(self, with_ref: bool = False) -> DataFrame:
        """The delivered readings; with `row_ref` when rows must be told apart."""
        df = self.table(READINGS)
        return with_row_ref(df) if with_ref else df

    def facts(self) -> DataFrame:
        return self.table(FACTS)

    def sectors(self) -> DataFrame:
        return self.table(SECTORS)

    def rule_tables(self, prefix: str = "") -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.table(prefix + TARIFF_RULES), self.table(prefix + CAP_RULES), self.table(prefix + FLOOR_RULES)

    def stamps(self, names: tuple[str, ...]) -> tuple:
        """Modification time and size of every file of the named tables."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        out = []
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.path(name))
            files = path.getFileSystem(conf).listFiles(path, True)
            while files.hasNext():
                status = files.next()
                out.append((status.getPath().toString(), status.getModificationTime(), status.getLen()))
        return tuple(sorted(out))

    def _memo(self, mode: str, build, prefix: str = "") -> RuleSet:
        names = (*(prefix + name for name in (TARIFF_RULES, CAP_RULES, FLOOR_RULES)), SECTORS)
        key = (self.spark.sparkContext.applicationId, self.root, mode, self.stamps(names))
        if key not in _RULE_SETS:
            _RULE_SETS[key] = build()
        return _RULE_SETS[key]

    def rules(self, checked: tuple[str, ...] = ALL_KINDS, prefix: str = "") -> RuleSet:
        """Validated, typed rules; raises RuleError on repeated keys or bad values
        in the tables named by `checked` (tariffs, caps, floors, sectors).
        With prefix=PROPOSED, the rules that are not yet in force.

        A rule set is validated once per application while its files are unchanged.
        """
        checked = tuple(sorted(checked))

        def build():
            tariffs, caps, floors = self.rule_tables(prefix)
            return load_rules(tariffs, caps, floors, self.sectors(), checked=checked)

        return self._memo("exact:" + ",".join(checked), build, prefix)

    def compat_rules(self) -> RuleSet:
        """Rules as the original job read them: single precision, unchecked."""
        def build():
            tariffs, caps, floors = self.rule_tables()
            return load_compat_rules(tariffs, caps, floors, self.sectors())

        return self._memo("compat", build)
