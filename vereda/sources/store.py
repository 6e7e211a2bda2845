"""Table stores for the layer tables: a folder of Parquet tables, or a JDBC database.

The database-backed run only needs append, replace and read of named tables,
so both stores offer exactly that.  Credentials for JDBC always come from the
caller.  Every write failure propagates, so a failed load fails the run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    def append(self, df: DataFrame, table: str) -> None:
        raise NotImplementedError

    def replace(self, df: DataFrame, table: str) -> None:
        raise NotImplementedError

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        raise NotImplementedError


@dataclass
class ParquetStore(TableStore):
    """Each table is a Parquet dataset below ``root``."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet(self.path(table))

    def replace(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))


@dataclass
class JdbcStore(TableStore):
    """Tables in a relational database reached over JDBC.

    ``read_partitions`` maps a table to ``(column, lower, upper, n)`` so a large
    table is read by n parallel range queries instead of one task.
    """

    url: str
    properties: dict = field(default_factory=dict)
    batch_size: int = 10_000
    write_partitions: int | None = None
    truncate_on_replace: bool = False
    read_partitions: dict = field(default_factory=dict)

    def _writer(self, df: DataFrame, mode: str):
        w = df.write.mode(mode).option("batchsize", str(self.batch_size))
        if self.write_partitions:
            w = w.option("numPartitions", str(self.write_partitions))
        if mode == "overwrite" and self.truncate_on_replace:
            w = w.option("truncate", "true")
        return w

    def append(self, df: DataFrame, table: str) -> None:
        self._writer(df, "append").jdbc(self.url, table, properties=self.properties)

    def replace(self, df: DataFrame, table: str) -> None:
        self._writer(df, "overwrite").jdbc(self.url, table, properties=self.properties)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        props = dict(self.properties)
        props.setdefault("fetchsize", "10000")
        if table in self.read_partitions:
            column, lower, upper, n = self.read_partitions[table]
            return spark.read.jdbc(
                self.url, table, column=column, lowerBound=lower, upperBound=upper,
                numPartitions=n, properties=props,
            )
        return spark.read.jdbc(self.url, table, properties=props)
