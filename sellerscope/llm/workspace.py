"""Intermediate tables of one run, written to the storage that the whole cluster shares."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sellerscope.session import work_location


#: Lets Spark delete an execution's shuffle files as soon as it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A fresh folder under ``spark.checkpoint.dir`` for the staged tables of one run.

    A staged table survives lost executors, is computed once however often it is read,
    and gives later joins its true size. The shuffle files behind it go once it is written.
    ``discard`` removes tables that this run staged and no longer needs.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_location(spark, name)
        self._tables: list[tuple[DataFrame, str]] = []

    @contextmanager
    def tidy(self) -> Iterator[None]:
        """Executions inside leave no shuffle files behind."""
        usual = self.spark.conf.get(CLEANUP, "false")
        self.spark.conf.set(CLEANUP, "true")
        try:
            yield
        finally:
            self.spark.conf.set(CLEANUP, usual)

    def stage(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self._tables)}"
        with self.tidy():
            df.write.option("compression", "zstd").parquet(path)
        staged = self.spark.read.schema(df.schema).parquet(path)
        self._tables.append((staged, path))
        return staged

    def discard(self, *tables: DataFrame) -> None:
        for staged, location in self._tables:
            if any(staged is table for table in tables):
                path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
