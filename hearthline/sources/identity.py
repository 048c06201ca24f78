"""Dense surrogate ids in a stated order, at any scale.

Rows are range-partitioned and sorted on the stated (unique) order and
checkpointed, which fixes which rows land in which partition.  Each row's
position inside its partition comes from the partition-local row counter;
partition sizes (one small row per partition) are summed into offsets.  The
ids therefore run 1..n (after any stored maximum) without gaps, and do not
depend on how the input was split.  No window runs over the whole table and
nothing but the per-partition counts reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def assign_identity(rows: DataFrame, order: Sequence[Column], output: str = "new_id",
                    stored_max: int | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``output`` = stored_max + 1 + the number of rows before this one in ``order``.

    ``order`` must be a strict order (unique on the input).  ``stored_max``
    is the largest id already stored (ids start at 1 when there is none).
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    indexed = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS))
    sizes = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the running sum is a window over a handful of rows.
    offsets = sizes.select("_pid", (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_before"))
    base = int(stored_max or 0)
    return (indexed.join(F.broadcast(offsets), "_pid")
            .withColumn(output, F.lit(base) + F.coalesce("_before", F.lit(0)) + F.col("_local") + 1)
            .drop("_pid", "_local", "_before"))


def stored_max_id(stored: DataFrame, id_column: str) -> int:
    """The largest id in a stored table, 0 when it is empty."""
    value = stored.agg(F.max(id_column)).first()[0]
    return int(value or 0)


ASSIGN_IDENTITY_SQL = """
SELECT claim_id, row_number() OVER (ORDER BY claim_date ASC NULLS FIRST, claim_id) AS new_id
FROM claim_history
"""


def claim_identity(claims: DataFrame, stored_max: int | None = None) -> DataFrame:
    """New ids for claims taken in claim-date order (undated first), then claim id."""
    order = [F.col("claim_date").asc_nulls_first(), F.col("claim_id").asc()]
    return assign_identity(claims.select("claim_id", "claim_date"), order, "new_id",
                           stored_max).select("claim_id", "new_id")
