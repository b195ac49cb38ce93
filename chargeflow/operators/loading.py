"""Loading rated readings into the fact table.

Each row is accepted or rejected with the first reason that applies. Among valid
rows sharing an id the earliest arrival (loaded_at, file_name, line_no, then the
physical row) is accepted, so exactly one copy of a line loaded twice gets in.
Only rows whose id may occur more than once, or was loaded before, are shuffled for it.
The contested ids are stored first, which lets adaptive execution split a very frequent id.

Writes are idempotent: a load owns the folder of its `load_id` in the fact and
quarantine tables and replaces it whole, and records the files it loaded last, so a
stopped or repeated load can simply run again. Tables are read with their declared
schema, so a load without a single accepted row is a table like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.functions.bitmaps import is_set, text_bits, text_part
from chargeflow.operators.quality import row_reason, stored
from chargeflow.operators.rating import FACT_COLUMNS, FACT_TYPES, STORED_TYPES, as_stored
from chargeflow.session import checkpoint_root
from chargeflow.sources import folders, versions
from chargeflow.sources.tables import ROW_REF, with_row_ref

LOAD_ID = "load_id"
ID_BUCKET = versions.BUCKET
DEFAULT_ID_BUCKETS = 256
# Rows of a filter of ids; 2,048 ids to a row keep it sharp (functions/bitmaps.py).
ID_PARTS = 4096
# The load that holds what a withdrawal kept; loads and increments are numbered.
KEPT = "kept"
QUARANTINE_COLUMNS = ["file_name", "line_no", "id", "reason"]
QUARANTINE_SCHEMA = "file_name string, line_no long, id string, reason string"
LEDGER_SCHEMA = "file_name string"
PROGRESS_SCHEMA = "file_name string, loaded_at timestamp, n_rows long, sum_charge decimal(38,2)"


def arrival_key() -> F.Column:
    """Order of arrival of a reading row; unique per physical row."""
    return F.struct("loaded_at", "file_name", "line_no", ROW_REF)


def classify(
    rated: DataFrame,
    loaded_ids: DataFrame | None = None,
    keep: str = "first",
    loaded_reason: str = "duplicate_id",
) -> DataFrame:
    """Every rated row with `reason`, null for the one row accepted for its id.

    keep="first" accepts the earliest valid arrival per id and rejects the others
    as duplicate_id; keep="last" accepts the latest. Valid rows whose id is in
    loaded_ids (ids loaded before) are rejected with loaded_reason.

    Only rows that may share their id with another row, or with a loaded one, are
    shuffled to compare their arrivals (`_contestable_ids`); the others keep their reason.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    bits, hashed = _contestable_ids(rated, loaded_ids), F.xxhash64("id")
    shared = F.col("id").isNotNull() & F.col("_bits").isNotNull() & F.forall(
        text_bits(hashed), lambda place: is_set(F.col("_bits"), place))
    split = with_row_ref(rated).join(F.broadcast(bits), text_part(hashed, ID_PARTS) == F.col("_part"), "left").withColumn(
        "_shared", F.coalesce(shared, F.lit(False))).drop("_part", "_bits")
    alone, several = (split.where(kept).drop("_shared").withColumn("reason", row_reason(rated))
                      for kept in (~F.col("_shared"), F.col("_shared")))

    pick = F.min if keep == "first" else F.max
    chosen = (
        several.where(F.col("reason").isNull())
        .groupBy(F.col("id").alias("_cid"))
        .agg(pick(arrival_key()).alias("_chosen"), F.count(F.lit(1)).alias("_n"))
    )
    if loaded_ids is not None:
        loaded = loaded_ids.select(F.col("id").alias("_loaded_id")).distinct()
        chosen = chosen.join(loaded, F.col("_cid") == F.col("_loaded_id"), "left")
    else:
        chosen = chosen.withColumn("_loaded_id", F.lit(None).cast("string"))
    contested = stored(chosen.where((F.col("_n") > 1) | F.col("_loaded_id").isNotNull()))
    reason = F.coalesce(
        F.col("reason"),
        F.when(F.col("_loaded_id").isNotNull(), F.lit(loaded_reason)),
        F.when(arrival_key() != F.col("_chosen"), F.lit("duplicate_id")),
    )
    marked = several.join(contested, F.col("id") == F.col("_cid"), "left").withColumn("reason", reason)
    return alone.unionByName(marked.drop("_cid", "_chosen", "_n", "_loaded_id"))


def _contestable_ids(rows: DataFrame, loaded_ids: DataFrame | None) -> DataFrame:
    """A filter of the ids that occur more than once in `rows` or are loaded, at most 16 MB.

    Ids are counted by their hash, which is all that is shuffled of them. The filter may let
    other ids pass, but misses none.
    """
    counted = rows.where("id IS NOT NULL").groupBy(F.xxhash64("id").alias("_hash")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = counted.where("_n > 1").select("_hash")
    if loaded_ids is not None:
        repeated = repeated.unionByName(loaded_ids.select(F.xxhash64("id").alias("_hash")))
    bits = repeated.select(text_part(F.col("_hash"), ID_PARTS).alias("_part"), F.explode(text_bits(F.col("_hash"))).alias("_bit"))
    return stored(bits.groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits")))


def accepted_facts(classified: DataFrame) -> DataFrame:
    """The accepted rows of a classification, as the seven fact columns."""
    return classified.where(F.col("reason").isNull()).select(*FACT_COLUMNS)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """The rejected rows of a classification, with their reasons."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


@dataclass(frozen=True)
class FactStore:
    """Folders of a fact table, its quarantine and its ledger of loaded files.

    Facts are laid out by id bucket and load, so a key check for a few ids reads
    only their buckets, and each load owns its partitions.
    """

    root: str
    buckets: int = 64
    id_parts: int = ID_PARTS

    @property
    def facts(self) -> str:
        return f"{self.root}/facts"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def ledger(self) -> str:
        return f"{self.root}/loaded_files"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"

    @property
    def seen_ids(self) -> str:
        return f"{self.root}/seen_ids"


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "decimal(18,2)": T.DecimalType(18, 2), "decimal(7,2)": T.DecimalType(7, 2),
}
FACT_SCHEMA = T.StructType([T.StructField(c, _TYPES[FACT_TYPES[c]]) for c in FACT_COLUMNS])
STORED_SCHEMA = T.StructType([T.StructField(c, _TYPES[STORED_TYPES[c]]) for c in FACT_COLUMNS])


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | str, exclude_load: str | None = None) -> DataFrame | None:
    """The rows of all loads at `path`, or of all but one; None if there is no table."""
    if not folders.exists(spark, path):
        return None
    df = read_loads(spark, path, schema)
    if exclude_load is not None:
        df = df.where(F.col(LOAD_ID) != exclude_load)
    return df.drop(LOAD_ID, ID_BUCKET)


def read_loads(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows of all loads at `path`, with their load and id bucket."""
    declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    layout = [T.StructField(LOAD_ID, T.StringType()), T.StructField(ID_BUCKET, T.IntegerType())]
    return spark.read.schema(T.StructType([*declared.fields, *layout])).parquet(path)


def write_partition(df: DataFrame, path: str, load_id: str, buckets: int | None = None) -> None:
    """Write df as load `load_id` of the table at `path`, by id bucket if `buckets` is
    given, replacing everything that an earlier attempt of that load wrote."""
    rows = df.withColumn(ID_BUCKET, id_bucket(buckets)).hint("rebalance", ID_BUCKET) if buckets else df
    out = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (out.partitionBy(ID_BUCKET) if buckets else out).parquet(f"{path}/{LOAD_ID}={load_id}")


def write_load(classified: DataFrame, store: FactStore, load_id: str = "0", stored_types: bool = False) -> DataFrame:
    """Write one load's accepted rows and rejected rows into their partitions.

    The classification is checkpointed once, so both writes read it instead of
    recomputing the rating and the duplicate resolution. Returns it, for further figures.
    """
    checkpoint_root(classified.sparkSession)
    needed = dict.fromkeys([*QUARANTINE_COLUMNS, *FACT_COLUMNS, "loaded_at"])
    staged = classified.select(*needed).checkpoint(eager=True)
    facts = accepted_facts(staged)
    if stored_types:
        facts = as_stored(facts)
    write_partition(facts, store.facts, load_id, store.buckets)
    write_partition(rejected_rows(staged), store.quarantine, load_id)
    return staged


def replace_facts(spark: SparkSession, classified: DataFrame, target: str, buckets: int = DEFAULT_ID_BUCKETS) -> DataFrame:
    """Replace the fact table at `target` by this load's accepted rows; returns them.

    Readers see the old table until the new one is complete, also if the load fails.
    """
    create_bucketed_facts(accepted_facts(classified), target, buckets, stored_types=False)
    return read_facts(spark, target)


def next_load_id(spark: SparkSession, store: FactStore) -> int:
    """One more than the highest load recorded in the ledger, 1 for the first."""
    if not folders.exists(spark, store.ledger):
        return 1
    row = read_loads(spark, store.ledger, LEDGER_SCHEMA).agg(F.max(F.col(LOAD_ID).try_cast("int")).alias("m")).collect()[0]
    return (row["m"] or 0) + 1


def write_seen_ids(classified: DataFrame, store: FactStore, load_id: str) -> None:
    """Note the ids that load `load_id` brought into the fact table in the filter of loaded ids.

    They are taken from the classification that `write_load` returned. Reading them back from the
    fact table would list the folders of all loads, which takes longer with each load.
    """
    ids = accepted_facts(classified)
    bits = ids.select(text_part(F.col("id"), store.id_parts).alias("part"), F.explode(text_bits(F.col("id"))).alias("bit"))
    write_partition(bits.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")), store.seen_ids, load_id)


def loaded_ids(spark: SparkSession, store: FactStore, for_ids: DataFrame, exclude_load: str | None = None) -> DataFrame:
    """Ids in the fact table that `for_ids` may hold too, leaving out one load.

    The filter of loaded ids tells which loads may have brought an id, so only their
    folders, for that id's bucket, are read: none at all for ids that are new. Loads that
    the filter does not know are read whole.
    """
    loads, known = ([name for name in folders.names(spark, path) if name.startswith(LOAD_ID)
                     and name != f"{LOAD_ID}={exclude_load}"] for path in (store.facts, store.seen_ids))
    paths = {f"{store.facts}/{load}/{name}" for load in set(loads) - set(known)
             for name in folders.names(spark, f"{store.facts}/{load}") if name.startswith(ID_BUCKET)}
    if known:
        seen = read_loads(spark, store.seen_ids, "part long, bits binary").where(~F.col(LOAD_ID).eqNullSafe(exclude_load)).drop(ID_BUCKET)
        ids = for_ids.where("id IS NOT NULL").select("id").distinct()
        asked = ids.select(text_part(F.col("id"), store.id_parts).alias("part"), text_bits(F.col("id")).alias("places"),
                           id_bucket(store.buckets).alias(ID_BUCKET))
        maybe = lambda: F.forall("places", lambda place: is_set(F.col("bits"), place))
        # All loads at once first, so that a new id meets one row, not one of each load.
        likely = asked.join(seen.groupBy("part").agg(F.bitmap_or_agg("bits").alias("bits")), "part").where(maybe()).drop("bits")
        found = likely.join(seen, "part").where(maybe()).select(LOAD_ID, ID_BUCKET).distinct()
        paths |= {f"{store.facts}/{LOAD_ID}={row[LOAD_ID]}/{ID_BUCKET}={row[ID_BUCKET]}" for row in found.collect()}
    # A load's accepted rows need not fill the bucket that a false find names. One listing of each
    # load tells, where asking for every bucket takes longer with each load.
    there = {f"{store.facts}/{load}/{name}" for load in {path.split("/")[-2] for path in paths}
             for name in folders.names(spark, f"{store.facts}/{load}")}
    filled = sorted(paths & there)
    return spark.read.schema("id string").parquet(*filled) if filled else spark.createDataFrame([], "id string")


def load_new_files(spark: SparkSession, rated: DataFrame, store: FactStore) -> int:
    """Load the files of `rated` that the ledger does not list yet.

    Ids accepted by earlier loads count as earlier arrivals. The load writes
    partition load_id = next ledger number and records its files last, so a load
    stopped at any point is repeated whole by the next run. Returns the load id.
    """
    load_id = next_load_id(spark, store)
    ledger = read_partitioned(spark, store.ledger, LEDGER_SCHEMA)
    todo = rated if ledger is None else rated.join(ledger.select("file_name").distinct(), "file_name", "left_anti")
    classified = classify(todo, loaded_ids=loaded_ids(spark, store, todo, exclude_load=str(load_id)))
    written = write_load(classified, store, str(load_id))
    write_seen_ids(written, store, str(load_id))
    files = todo.select("file_name").distinct()
    write_partition(files, store.ledger, str(load_id))
    return load_id


def withdraw_file(rated: DataFrame, store: FactStore, file_name: str, into: FactStore) -> None:
    """Write to `into` what `store` would hold had `file_name` never been delivered.

    `rated` holds the readings that were loaded, in order of arrival. An id whose fact came
    from the file gets its earliest valid reading from another file, or disappears; all
    other facts are copied as they are. `store` is left alone, so a withdrawal stopped
    halfway leaves a complete fact table, and withdrawing the file again changes nothing.
    """
    spark = rated.sparkSession
    rows = with_row_ref(rated)
    first = F.min(F.struct("loaded_at", "file_name"))
    owned = stored(
        rows.where(row_reason(rows).isNull()).groupBy(F.col("id").alias("_owned")).agg(first.alias("_first"))
        .where(F.col("_first.file_name") == file_name).select("_owned")
    )
    is_owned = F.col("id") == F.col("_owned")
    others = stored(rows.where(F.col("file_name") != file_name).join(owned, is_owned, "left_semi"))
    again = stored(classify(others).select(*dict.fromkeys([*QUARANTINE_COLUMNS, *FACT_COLUMNS])))

    facts = read_partitioned(spark, store.facts, FACT_SCHEMA).join(owned, is_owned, "left_anti")
    write_partition(facts.unionByName(accepted_facts(again)), into.facts, KEPT, into.buckets)
    rejected = read_partitioned(spark, store.quarantine, QUARANTINE_SCHEMA).where(F.col("file_name") != file_name)
    rejected = rejected.join(owned, is_owned, "left_anti")
    write_partition(rejected.unionByName(rejected_rows(again)), into.quarantine, KEPT)
    for source, target, schema in (
        (store.progress, into.progress, PROGRESS_SCHEMA), (store.ledger, into.ledger, LEDGER_SCHEMA),
    ):
        noted = read_partitioned(spark, source, schema)
        if noted is not None:
            write_partition(noted.where(F.col("file_name") != file_name), target, KEPT)


def merge_latest(target: DataFrame, winners: DataFrame) -> DataFrame:
    """The target with each winner's row replacing or adding the row of its id."""
    kept = target.join(winners.select(F.col("id").alias("_wid")), F.col("id") == F.col("_wid"), "left_anti")
    return as_stored(kept).unionByName(as_stored(winners.select(*FACT_COLUMNS)))


def id_bucket(buckets: int) -> F.Column:
    """The hash bucket of a row's id among `buckets`."""
    return F.pmod(F.xxhash64(F.col("id")), F.lit(buckets)).cast("int")


def create_bucketed_facts(facts: DataFrame, path: str, buckets: int = DEFAULT_ID_BUCKETS, stored_types: bool = True) -> None:
    """Write a fact table in buckets by a hash of its id, as the next version of the table at `path`."""
    rows = (as_stored(facts) if stored_types else facts).select(*FACT_COLUMNS).withColumn(ID_BUCKET, id_bucket(buckets))
    versions.publish(rows, path, buckets, versions.current(facts.sparkSession, path))


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """The fact table at `path` in its latest version; a folder without versions is read as it is."""
    version = versions.current(spark, path)
    return version.read(spark) if version else spark.read.schema(STORED_SCHEMA).parquet(path)


def upsert_facts(spark: SparkSession, target: str, winners: DataFrame) -> DataFrame:
    """Merge winners into the fact table at `target` and return it.

    Only the id buckets that winners fall in are read and written, each once, into a new
    version of the table. A merge that stops halfway leaves the table as it was, and merging
    the same rows again leaves it unchanged. A folder of plain parquet files is rewritten
    whole by its first merge, which gives it buckets.
    """
    version = versions.current(spark, target)
    if version is None:
        merged = merge_latest(read_facts(spark, target), winners).withColumn(ID_BUCKET, id_bucket(DEFAULT_ID_BUCKETS))
        return versions.publish(merged, target, DEFAULT_ID_BUCKETS).read(spark)
    bucket = id_bucket(version.buckets)
    touched = [row["b"] for row in winners.select(bucket.alias("b")).distinct().collect()]
    merged = merge_latest(version.read(spark, touched), winners).withColumn(ID_BUCKET, bucket)
    return versions.publish(merged, target, version.buckets, version, keep=True).read(spark)


def merge_readings(rated: DataFrame, target: str, load_id: str = "0") -> DataFrame:
    """Merge the latest valid version of each rated reading into the fact table at `target`.

    Rows that the table would refuse are written to `rejected_by_merge(target)` with their
    reason, as load `load_id`. Earlier versions of a reading are superseded, not rejected.
    """
    needed = dict.fromkeys([*QUARANTINE_COLUMNS, *FACT_COLUMNS])
    classified = stored(classify(rated, keep="last").where("reason IS NULL OR reason <> 'duplicate_id'").select(*needed))
    write_partition(rejected_rows(classified), rejected_by_merge(target), load_id)
    return upsert_facts(rated.sparkSession, target, accepted_facts(classified))


def rejected_by_merge(target: str) -> str:
    """The folder of rows that merges into `target` refused."""
    return f"{target}_rejected"


def write_partitioned_by_year(facts: DataFrame, path: str) -> DataFrame:
    """Write facts with one folder per year (null years in their own) and read back."""
    facts.select(*FACT_COLUMNS).write.mode("overwrite").partitionBy("year").parquet(path)
    back = facts.sparkSession.read.schema(FACT_SCHEMA).parquet(path)
    return back.select(*FACT_COLUMNS)
