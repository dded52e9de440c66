"""Batch and streaming sources."""

from stratus.sources.tables import (
    PARTITION_KEY, kafka_messages, read_locations, read_messages, read_observations,
    read_responses, stream_messages, stream_observations, stream_path,
    stream_responses, stream_table,
)

__all__ = [
    "PARTITION_KEY", "kafka_messages", "read_locations", "read_messages", "read_observations",
    "read_responses", "stream_messages", "stream_observations", "stream_path",
    "stream_responses", "stream_table",
]
