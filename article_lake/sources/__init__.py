"""Reading the message topic and tables, and writing the sinks."""

from article_lake.sources.tables import path_exists, read_table
from article_lake.sources.topic import TopicSource, read_stream, read_topic

__all__ = ["TopicSource", "path_exists", "read_stream", "read_table", "read_topic"]
