"""Tables that change as a whole: a version is written first and then named current.

A table lies in buckets, each a folder that never changes once written. A version lists the
folder of every bucket, so a change writes the buckets it touches and takes the others over.
Renaming the list into place is the only step that readers can see. A run that stops before
it leaves the table as it was, and a reader keeps the version it began with.

The rename must be atomic, as it is on HDFS and local disks. Of two writers that start from
the same version the second fails, and can run again. Folders of older versions stay until
whoever keeps the storage removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chargeflow.sources import folders

BUCKET = "id_bucket"
_LISTS, _DATA = "_versions", "_data"  # Spark's own scans of the folder skip both
_LIST_SCHEMA = "buckets int, columns string, folders map<int,string>"


@dataclass(frozen=True)
class Version:
    """One state of the table at `path`: its columns and the folder of each filled bucket."""

    path: str
    number: int
    buckets: int
    columns: str
    folders: dict[int, str]

    def read(self, spark: SparkSession, buckets: Iterable[int] | None = None) -> DataFrame:
        """The table's rows, or those of some buckets."""
        wanted = self.folders if buckets is None else self.folders.keys() & set(buckets)
        if not wanted:
            return spark.createDataFrame([], self.columns)
        paths = [f"{self.path}/{_DATA}/{self.folders[b]}/{BUCKET}={b}" for b in sorted(wanted)]
        return spark.read.schema(self.columns).parquet(*paths)


class Conflict(RuntimeError):
    """Another writer has published the version that this one was to become."""


def current(spark: SparkSession, path: str, number: int | None = None) -> Version | None:
    """The latest version of the table at `path`, or the one numbered so; None without any."""
    number = number or max((int(name) for name in folders.names(spark, f"{path}/{_LISTS}") if name.isdigit()), default=0)
    if not number:
        return None
    row = spark.read.schema(_LIST_SCHEMA).parquet(f"{path}/{_LISTS}/{number}").first()
    return Version(path, number, row["buckets"], row["columns"], row["folders"])


def publish(rows: DataFrame, path: str, buckets: int, before: Version | None = None, keep: bool = False) -> Version:
    """Write `rows`, which carry their bucket in BUCKET, as the version after `before`.

    With `keep`, buckets that no row falls in are taken over from `before`.
    """
    spark, folder = rows.sparkSession, uuid.uuid4().hex
    columns = T.StructType([f for f in rows.schema.fields if f.name != BUCKET])
    # Rebalancing gathers small buckets in a task and gives a large one several tasks.
    rows.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{path}/{_DATA}/{folder}")
    # The names of the bucket folders tell which are filled, so no rows are read back.
    written = [name for name in folders.names(spark, f"{path}/{_DATA}/{folder}") if name.startswith(f"{BUCKET}=")]
    filled = {**(before.folders if before and keep else {}), **{int(name.split("=")[1]): folder for name in written}}
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.fields)
    version = Version(path, (before.number if before else 0) + 1, buckets, ddl, filled)
    _name_current(spark, version)
    return version


def _name_current(spark: SparkSession, version: Version) -> None:
    draft, final = f"{version.path}/{_LISTS}/draft-{uuid.uuid4().hex}", f"{version.path}/{_LISTS}/{version.number}"
    listed = spark.createDataFrame([(version.buckets, version.columns, version.folders)], _LIST_SCHEMA)
    listed.coalesce(1).write.parquet(draft)
    if not folders.rename_if_free(spark, draft, final):
        raise Conflict(f"{final} exists already; start again from it")
