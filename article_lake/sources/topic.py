"""The message topic, as a bounded table or as a stream.

Kafka is the production source (``format="kafka"``). Where the Kafka connector is absent, a folder
of Parquet files with the same columns (``key, value, topic, partition, offset, timestamp,
timestampType``) stands in, and the downstream code is the same.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from article_lake.schemas import MESSAGE
from article_lake.sources.tables import is_directory


@dataclass(frozen=True)
class TopicSource:
    """Where messages come from.

    ``format`` is ``kafka`` or a file format such as ``parquet``. For Kafka, ``path`` is unused and
    ``options`` carries ``kafka.bootstrap.servers`` and ``subscribe``. ``max_per_trigger`` bounds a
    micro-batch: offsets for Kafka, files otherwise.
    """

    path: str = ""
    format: str = "parquet"
    options: dict = field(default_factory=dict)
    max_per_trigger: int | None = None


def read_topic(spark: SparkSession, source: TopicSource | str) -> DataFrame:
    """The whole topic as a bounded table, from the earliest offsets."""
    if isinstance(source, str):
        source = TopicSource(path=source)
    if source.format == "kafka":
        reader = spark.read.format("kafka").option("startingOffsets", "earliest")
        return reader.options(**source.options).load()
    return spark.read.format(source.format).schema(MESSAGE).options(**source.options).load(source.path)


def read_stream(spark: SparkSession, source: TopicSource | str) -> DataFrame:
    """The topic as an unbounded table of binary keys and values."""
    if isinstance(source, str):
        source = TopicSource(path=source)
    if source.format == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        if source.max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", source.max_per_trigger)
        return reader.options(**source.options).load()
    reader = spark.readStream.format(source.format).schema(MESSAGE)
    if source.max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_per_trigger)
    path = source.path
    if not is_directory(spark, path):
        # A file stream watches a folder: watch the file's folder for that file name only.
        path, name = os.path.split(path.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
    return reader.options(**source.options).load(path)
