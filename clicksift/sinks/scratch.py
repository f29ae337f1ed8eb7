"""Intermediate tables in the shared folder that go once they are not needed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicksift.session import scratch_path


class ScratchTable:
    """``rows`` computed once and written to a new folder, so that later steps
    survive the loss of an executor.  Read them from ``table``; ``remove``
    deletes the folder again."""

    def __init__(self, rows: DataFrame, name: str):
        self._spark = rows.sparkSession
        self._folder = scratch_path(self._spark, name)
        rows.write.parquet(self._folder)
        self.table = self._spark.read.schema(rows.schema).parquet(self._folder)

    def remove(self) -> None:
        folder = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
