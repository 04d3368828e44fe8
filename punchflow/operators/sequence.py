"""Dense, gap-free numbering of rows in a global order, without one big task.

A global ``row_number()`` moves every row into a single partition.  Instead
the rows are range-partitioned and sorted on the order key, each row is
tagged with its partition and its position inside it, and the tagged rows
are checkpointed so the tags never change on recomputation.  A per-partition
count (one row per partition, a size bounded by the partition count) gives
each partition its starting offset; that small table is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def _materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's checkpoint folder."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        conf_dir = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not conf_dir:
            raise RuntimeError("numbering rows needs spark.checkpoint.dir to be set on the session")
        sc.setCheckpointDir(conf_dir)
    return df.checkpoint(eager=True)


def number_rows(df: DataFrame, order_by: list[str | Column], out_col: str, base: int = 0) -> DataFrame:
    """Add ``out_col`` = base + rank of the row in ``order_by`` order (1, 2, ...).

    Rows tied on the whole order key get distinct numbers in arbitrary order;
    callers pass a unique key when the numbering must be reproducible.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    tagged = (df.repartitionByRange(*cols).sortWithinPartitions(*cols)
              .withColumn("_seq_part", F.spark_partition_id())
              .withColumn("_seq_mono", F.monotonically_increasing_id()))
    tagged = _materialize(tagged)
    per_part = tagged.groupBy("_seq_part").agg(
        F.count(F.lit(1)).alias("_seq_n"), F.min("_seq_mono").alias("_seq_first"))
    w = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_seq_offset", F.coalesce(F.sum("_seq_n").over(w), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.select("_seq_part", "_seq_offset", "_seq_first")), "_seq_part")
    return numbered.withColumn(
        out_col,
        (F.lit(base).cast("bigint") + F.col("_seq_offset") + (F.col("_seq_mono") - F.col("_seq_first")) + 1)
        .cast("bigint"),
    ).drop("_seq_part", "_seq_mono", "_seq_first", "_seq_offset")
