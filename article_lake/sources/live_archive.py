"""An archive that takes new batches while it is compacted.

Each batch is a folder of its own, and so is each compacted generation. A generation lists the batches that
it holds; this list is written last, and with it readers switch over: they take the newest complete
generation and every complete batch that it does not list. So a batch that arrives during compaction stays
where it is until the next one, and a job that fails half-way changes nothing. Superseded folders are never
read again and can be removed by whoever runs the archive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from article_lake.sources.sinks import CATEGORY_DIR, DAY, by_day, days_spread, partitioned_layout, read_archive, write_compacted
from article_lake.sources.tables import complete_folders


@dataclass(frozen=True)
class LiveArchive:
    """The archive at ``path``, whose rows have the columns of ``schema``."""

    spark: SparkSession
    path: str
    schema: T.StructType

    def _batches(self) -> list[str]:
        return complete_folders(self.spark, f"{self.path}/batches")

    def _generation(self) -> int:
        """The newest complete generation; 0 before the first."""
        return max(map(int, complete_folders(self.spark, f"{self.path}/generations", "held")), default=0)

    def _held(self, generation: int) -> set[str]:
        """Batches inside a generation: one short label for each batch ever ingested."""
        if not generation:
            return set()
        return {r[0] for r in self.spark.read.schema("batch string").parquet(f"{self.path}/generations/{generation}/held").collect()}

    def append(self, rows: DataFrame, batch: str) -> None:
        """Add a batch, by publication day and category. A batch that is there already stays as it is."""
        if batch not in self._held(self._generation()) | set(self._batches()):
            laid_out = by_day(partitioned_layout(rows.select(*self.schema.fieldNames())))
            with days_spread(self.spark):
                laid_out.write.mode("overwrite").partitionBy(DAY, CATEGORY_DIR).parquet(f"{self.path}/batches/{batch}")

    def _read(self, generation: int, batches: list[str]) -> DataFrame:
        folders = [f"{self.path}/batches/{b}" for b in batches]
        if generation:
            folders.append(f"{self.path}/generations/{generation}/rows")
        rows = self.spark.createDataFrame([], self.schema).withColumn(DAY, F.to_date(F.lit(None)))
        for folder in folders:
            rows = rows.unionByName(read_archive(self.spark, folder, self.schema))
        return rows

    def read(self) -> DataFrame:
        """All rows, with ``published_day``."""
        generation = self._generation()
        return self._read(generation, sorted(set(self._batches()) - self._held(generation)))

    def compact(self, rows_per_file: int = 100_000) -> None:
        """Fold the batches that are complete now into a new generation with few files; without any, do nothing."""
        generation = self._generation()
        held = self._held(generation)
        fresh = sorted(set(self._batches()) - held)
        if fresh:
            folder = f"{self.path}/generations/{generation + 1}"
            write_compacted(self._read(generation, fresh).drop(DAY), f"{folder}/rows", rows_per_file)
            labels = self.spark.createDataFrame([(b,) for b in [*sorted(held), *fresh]], "batch string")
            labels.coalesce(1).write.mode("overwrite").parquet(f"{folder}/held")
