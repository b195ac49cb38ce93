"""Row numbers, batches and per-batch and per-file totals of delivered files.

Numbers follow line order within each file; exact copies of a line get
consecutive numbers. One very large file is numbered in blocks of lines by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.operators.ordering import running_totals
from chargeflow.sources.tables import ROW_REF, with_row_ref

DEFAULT_BATCH_SIZE = 1000
BLOCK_LINES = 1 << 16
CROWDED = 4  # rows per line, on average, from which a block is numbered line by line
SLICES = 1024


def number_rows(readings: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add `row_no`: 1-based within each file_name in line_no order, without gaps.

    Rows are counted per block of lines; what a file's earlier blocks hold gives where a
    block begins, and a window numbers each block. A block with far more rows than lines
    repeats some of them. It is numbered line by line, the copies of a line in slices by
    their physical row, so a line copied very often is still spread over many tasks. Rows
    without a file_name count as one file.
    """
    df = with_row_ref(readings)
    placed = df.withColumn("_file", F.coalesce("file_name", F.lit(""))).withColumn("_block", F.floor(F.col("line_no") / block_lines))
    blocks = placed.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = lambda *within: Window.partitionBy(*within).rowsBetween(Window.unboundedPreceding, -1)
    held = lambda window: F.coalesce(F.sum("_n").over(window), F.lit(0))
    begins = blocks.select("_file", "_block", held(before("_file").orderBy("_block")).alias("_begin"))
    cell = ["_file", "_block"]
    crowded = blocks.where(F.col("_n") > CROWDED * block_lines).select(*cell, F.lit(True).alias("_crowded"))
    if not crowded.isEmpty():  # at most one row per CROWDED * block_lines rows
        placed = placed.join(F.broadcast(crowded), cell, "left").withColumns({
            "_line": F.when(F.col("_crowded"), F.col("line_no")).otherwise(-1),
            "_slice": F.when(F.col("_crowded"), F.pmod(F.xxhash64(ROW_REF), F.lit(SLICES))).otherwise(0)})
        cell += ["_line", "_slice"]
        begins = placed.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n")).join(begins, ["_file", "_block"]).select(
            *cell, (F.col("_begin") + held(before("_file", "_block").orderBy("_line", "_slice"))).alias("_begin"))
    # Joined last, so that blocks are counted while the rows are being numbered.
    numbered = placed.withColumn("_in_cell", F.row_number().over(Window.partitionBy(*cell).orderBy("line_no", ROW_REF)))
    return numbered.join(begins, cell).select(*[c for c in df.columns if c != ROW_REF], (F.col("_begin") + F.col("_in_cell")).alias("row_no"))


def assign_batches(numbered: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Add the 0-based `batch_no` of each numbered row: consecutive runs of
    batch_size rows that restart in each file."""
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    return numbered.withColumn("batch_no", F.floor((F.col("row_no") - 1) / F.lit(batch_size)).cast("bigint"))


def filter_row_range(numbered: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rows whose position in their file lies in (lo, hi]."""
    return numbered.where((F.col("row_no") > F.lit(lo)) & (F.col("row_no") <= F.lit(hi)))


def file_arrivals(readings: DataFrame) -> DataFrame:
    """file_name and its arrival, the earliest loaded_at of its rows."""
    return readings.groupBy("file_name").agg(F.min("loaded_at").alias("loaded_at"))


def charge_sum(col: str = "charge") -> F.Column:
    """Sum of charges, nulls ignored, 0 rather than null when there are none."""
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)")


def batch_totals(rated_batches: DataFrame) -> DataFrame:
    """Rows and charge sum per (file_name, batch_no), with the file's arrival."""
    return rated_batches.groupBy("file_name", "batch_no").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_rows"),
        charge_sum().alias("sum_charge"),
    )


def file_totals(rated: DataFrame) -> DataFrame:
    """Rows and charge sum per file, with its arrival."""
    return rated.groupBy("file_name").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_rows"),
        charge_sum().alias("sum_charge"),
    )


def _carried(out: DataFrame, start_rows: int, start_charge) -> DataFrame:
    """Running figures continued from totals carried over from an earlier run."""
    if start_rows:
        out = out.withColumn("cum_rows", F.col("cum_rows") + F.lit(start_rows))
    if start_charge:
        kind = out.schema["cum_charge"].dataType
        out = out.withColumn("cum_charge", (F.col("cum_charge") + F.lit(start_charge)).cast(kind))
    return out


def running_batch_totals(totals: DataFrame, start_rows: int = 0, start_charge=0) -> DataFrame:
    """Cumulative rows and charge after each batch, files in arrival order
    (loaded_at, then file_name), batches in order within a file, starting from
    the given carried-over totals."""
    out = running_totals(
        totals, ["loaded_at", "file_name", "batch_no"], count_as="seq",
        sums={"cum_rows": "n_rows", "cum_charge": "sum_charge"},
    )
    return _carried(out, start_rows, start_charge)


def running_file_totals(totals: DataFrame, start_rows: int = 0, start_charge=0) -> DataFrame:
    """Cumulative rows and charge after each file in arrival order, starting from
    the given carried-over totals."""
    out = running_totals(
        totals, ["loaded_at", "file_name"], count_as="seq",
        sums={"cum_rows": "n_rows", "cum_charge": "sum_charge"},
    )
    return _carried(out, start_rows, start_charge)
