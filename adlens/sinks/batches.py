"""Tables that a stream writes batch by batch.

Each batch has a folder of its own, which a replay of the batch overwrites.
When a run has written ``merge_at`` of them they are merged into one, and so
are ``merge_at`` merged ones, so the number of folders and small files grows
with the logarithm of the number of batches and each row is rewritten a few
times at most.

A merged folder is complete before those it replaces are removed.  A failure
in between leaves rows twice, so readers drop repeated rows; the ``batch_id``
column tells equal rows of different batches apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_AT = 50


class BatchTable:
    """Writer of the table at ``path``; one writer at a time.

    It merges and removes only folders that it wrote itself.  Those of an
    earlier run stay as they are.
    """

    def __init__(self, spark: SparkSession, path: str, merge_at: int = MERGE_AT):
        self._spark, self._path, self._merge_at = spark, path, merge_at
        self._written: list[list[str]] = [[]]  # names of folders, by how often their rows were merged

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store the rows of a batch in place of what an earlier try stored; gives them as stored, until the next batch."""
        name = str(batch_id)
        # Only batches before this one are merged: Spark may still replay the last.
        self._merge([n for n in self._written[0] if n != name], 0)
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(self._folder(name))
        if name not in self._written[0]:
            self._written[0].append(name)
        return self._spark.read.schema(rows.schema).parquet(self._folder(name))

    def _folder(self, name: str) -> str:
        return f"{self._path}/batches={name}"

    def _merge(self, names: list[str], level: int) -> None:
        if len(names) < self._merge_at:
            return
        merged = f"{names[0].split('-')[0]}-{names[-1].split('-')[-1]}"
        folders = [self._folder(n) for n in names]
        self._spark.read.parquet(*folders).write.mode("overwrite").parquet(self._folder(merged))
        path = self._spark._jvm.org.apache.hadoop.fs.Path
        files = path(self._path).getFileSystem(self._spark._jsc.hadoopConfiguration())
        for folder in folders:
            files.delete(path(folder), True)
        self._written[level] = [n for n in self._written[level] if n not in names]
        if level + 1 == len(self._written):
            self._written.append([])
        self._written[level + 1].append(merged)
        self._merge(self._written[level + 1], level + 1)
