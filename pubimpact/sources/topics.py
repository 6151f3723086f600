"""File-based and Kafka transports for message topics.

Both accept messages with `topic`, `msg_key` and `payload`, and return a stream of `topic`,
`msg_offset`, `sent_at` and `payload`. Delivery is at-least-once: retrying a failed publish can
produce duplicates, which scoring and the deduplicating consumer ignore.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftleft,
)

from pubimpact.functions.periods import to_utc_ntz
from pubimpact.schemas import TABLE_SCHEMAS, TOPIC_PREFIX
from pubimpact.sources.folders import list_child_names, create_marker, exists
from pubimpact.sources.tables import BYTES_PER_TRIGGER

_STORED_MESSAGE_SCHEMA = f"{TABLE_SCHEMAS['paper_messages']}, msg_key string"

# Directory with one marker file per completed publish, named after its first offset.
_FIRST_OFFSETS = "_first_offsets"


class Topics(Protocol):
    """The message transport interface used by the jobs."""

    def publish(self, messages: DataFrame) -> None:
        """Send each message to its topic."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a stream of all paper topics, starting at the earliest offset."""


@dataclass(frozen=True)
class FileTopicTransport:
    """Stores topics as Parquet in `<folder>/topic=<name>/`. Supports one publisher at a time."""

    folder: str
    bytes_per_trigger: int = BYTES_PER_TRIGGER

    def publish(self, messages: DataFrame) -> None:
        """Append messages. Offsets follow all existing ones, in row order, and may have gaps."""
        first_offset = self._next_offset(messages.sparkSession)
        output_df = messages.select(
            "topic",
            (monotonically_increasing_id() + first_offset).alias("msg_offset"),
            to_utc_ntz(current_timestamp()).alias("sent_at"),
            "payload",
            "msg_key",
        )
        output_df.write.mode("append").partitionBy("topic").parquet(self.folder)
        create_marker(
            messages.sparkSession, f"{self.folder}/{_FIRST_OFFSETS}/{first_offset}"
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a stream of all topics, starting at the earliest offset."""
        reader = spark.readStream.schema(_STORED_MESSAGE_SCHEMA)
        reader = reader.option("maxBytesPerTrigger", self.bytes_per_trigger)
        return reader.parquet(self.folder).drop("msg_key")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far, including their keys."""
        return spark.read.schema(_STORED_MESSAGE_SCHEMA).parquet(self.folder)

    def _next_offset(self, spark: SparkSession) -> int:
        if not exists(spark, self.folder):
            return 0
        # Parquet statistics let the scan skip files written before the last completed publish.
        min_offset = max(
            map(int, list_child_names(spark, f"{self.folder}/{_FIRST_OFFSETS}")),
            default=0,
        )
        recent_df = self.read(spark).filter(col("msg_offset") >= min_offset)
        return recent_df.agg(
            coalesce(F.max("msg_offset") + 1, lit(min_offset))
        ).first()[0]


@dataclass(frozen=True)
class KafkaTopicTransport:
    """Kafka transport for the paper topics. Requires Spark's Kafka connector on the classpath."""

    bootstrap_servers: str
    offsets_per_trigger: int | None = None

    def publish(self, messages: DataFrame) -> None:
        """Send each message to its topic. Messages sharing a key go to one partition, in order."""
        records = messages.select(
            "topic", col("msg_key").alias("key"), col("payload").alias("value")
        )
        writer = records.write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.bootstrap_servers).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a stream of all paper topics, starting at the earliest offset."""
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("subscribePattern", f"{TOPIC_PREFIX}.*")
            .option("startingOffsets", "earliest")
        )
        if self.offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", self.offsets_per_trigger)
        return parse_kafka_records(reader.load())


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    Kafka offsets are per partition, so the partition id is packed into the low 16 bits. The
    resulting `msg_offset` is unique within a topic and preserves per-key ordering.
    """
    return records.select(
        "topic",
        (shiftleft("offset", 16) + col("partition")).alias("msg_offset"),
        to_utc_ntz(col("timestamp")).alias("sent_at"),
        col("value").cast("string").alias("payload"),
    )
