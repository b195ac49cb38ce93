"""Running counts and sums in a total order, at any group size.

A window over one group puts the whole group in one task, and one delivered file can
hold a large share of all rows. `running_totals` instead cuts the rows into ranges of
(group, order keys), so a large group spans many ranges:

1. the rows are written once to the shared checkpoint folder with the number of their
   range, so that both later steps see the same ranges and a lost executor recomputes
   nothing from a new cut;
2. the totals of each group in each range give what the group held in earlier ranges.
   Only the group that a range begins with can have begun earlier, so these carried
   totals are at most one row per range and are broadcast;
3. a window within each range and group adds the running totals to what was carried.

Order keys must make the order total where it matters; ties are numbered in an arbitrary
but consistent way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.operators.quality import stored

_RANGE = "_rt_range"
_CARRIED = "_rt_carried_"


def _measures(df: DataFrame, count_as: str | None, sums: dict[str, str]) -> dict[str, tuple[Column, T.DataType]]:
    """Per output name, the value that each row adds and the type of the total."""
    measures = {count_as: (F.lit(1), T.LongType())} if count_as else {}
    for name, source in sums.items():
        kind = df.schema[source].dataType
        # A running decimal sum keeps the scale but needs the widest precision.
        kind = T.DecimalType(38, kind.scale) if isinstance(kind, T.DecimalType) else kind
        measures[name] = (F.coalesce(F.col(source), F.lit(0)), kind)
    return measures


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    within: str | None = None,
    count_as: str | None = None,
    sums: dict[str, str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add running totals to every row, in order of `order_by` within `within`.

    count_as names a 1-based running row count; sums maps output names to columns to
    accumulate (decimal, integer or double), a null counting as 0. Totals restart for
    each value of `within`, rows without a value being one group; without `within` they
    run over the whole table. `num_partitions` sets the number of ranges, which
    otherwise follows the session's shuffle settings. Returns df's columns plus the totals.
    """
    measures = _measures(df, count_as, dict(sums or {}))
    if not measures:
        raise ValueError("running_totals needs count_as or sums")
    group = [within] if within else []
    ranges = [num_partitions] if num_partitions else []
    ranged = stored(df.repartitionByRange(*ranges, *group, *order_by).withColumn(_RANGE, F.spark_partition_id()))

    per_range = ranged.groupBy(_RANGE, *group).agg(*[F.sum(value).alias(name) for name, (value, _) in measures.items()])
    earlier = Window.partitionBy(*group).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select(
        F.col(_RANGE).alias(_CARRIED + "range"),
        *[F.col(g).alias(_CARRIED + "group") for g in group],
        *[F.sum(name).over(earlier).alias(_CARRIED + "of_" + name) for name in measures],
    ).where(F.col(_CARRIED + "of_" + next(iter(measures))).isNotNull())
    same = F.col(_RANGE) == F.col(_CARRIED + "range")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(_CARRIED + "group"))

    so_far = Window.partitionBy(_RANGE, *group).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(F.broadcast(carried), same, "left").select(
        *df.columns,
        *[
            (F.sum(value).over(so_far) + F.coalesce(F.col(_CARRIED + "of_" + name), F.lit(0))).cast(kind).alias(name)
            for name, (value, kind) in measures.items()
        ],
    )
