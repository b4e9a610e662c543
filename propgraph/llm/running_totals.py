"""Running totals over a whole table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propgraph.session import cut_lineage


def running_totals(rows: DataFrame, order: str, values: list[str], key: str | None = None) -> DataFrame:
    """``rows`` with ``<value>_before``: each value's total over all earlier rows (of the same key).

    ``order`` must be unique (within a key). Rows are sorted into ranges; only
    one total per range and key is summed across ranges.
    """
    keys = [key] if key else []
    parts = cut_lineage(rows.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id()))
    totals = parts.groupBy(*keys, "_range").agg(*(F.sum(v).alias(v) for v in values))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*keys, "_range", *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}_base") for v in values))
    within = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    summed = parts.join(bases, [*keys, "_range"]).withColumns(
        {f"{v}_before": F.col(f"_{v}_base") + F.coalesce(F.sum(v).over(within), F.lit(0)) for v in values}
    )
    return summed.drop("_range", *(f"_{v}_base" for v in values))
