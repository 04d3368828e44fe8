"""Table access: the source tables with their declared schemas, and JDBC reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punchflow import schemas


class TableSet:
    """Named tables stored as Parquet under one root folder.

    ``layout`` places a table; the default ``{root}/{name}.parquet`` matches a
    folder of landed extracts.  Each table is read with its declared schema.
    """

    def __init__(self, spark: SparkSession, root: str, layout: str = "{root}/{name}.parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout

    def path(self, name: str) -> str:
        return self.layout.format(root=self.root, name=name)

    def read(self, name: str) -> DataFrame:
        schema = schemas.TABLES.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)


def read_jdbc(spark: SparkSession, url: str, table: str, *, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table or a parenthesised query over JDBC.

    With ``partition_column`` the read is split into ``num_partitions``
    range queries on that numeric column so executors read in parallel.
    Timestamps without zone are read as ``timestamp_ntz``.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()
