"""Readers for message topics (live or dumped) and for side tables."""

from topicflow.sources.topics import MESSAGE_SCHEMA, TopicSource, read_table, table_path

__all__ = ["MESSAGE_SCHEMA", "TopicSource", "read_table", "table_path"]
