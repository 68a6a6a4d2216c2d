"""Message topics, one per symbol, backed by Kafka or the file system.

Both backends return the columns of ``MESSAGE_SCHEMA``, so jobs can read either interchangeably.
"""

from __future__ import annotations

import re
import secrets
import socket
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from functools import cached_property
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from tickloom.operators.messages import filter_subscribed, topics_for_symbols
from tickloom.sources.files import Folder, RunFolderTracker
from tickloom.sources.table import Table

MESSAGE_SCHEMA = (
    "partition_no int, offset_no long, broker_time timestamp, payload binary, "
    "delivery_no int, topic string"
)

StartingOffsets = Literal["latest", "earliest"]

# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1
_LOWEST_DELIVERY = -(1 << 31)

# A write stages its files under this attempt ID, and also commits any left there by a failed write.
_JOB_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"

# Valid Kafka topic names.
_KAFKA_TOPIC_PATTERN = re.compile(r"[A-Za-z0-9._-]{1,249}")
_CONNECT_TIMEOUT_SECONDS = 5


class Topics(Protocol):
    """A set of topics to publish to and subscribe to."""

    def publish(self, messages: DataFrame, delivery_no: int | None) -> None:
        """Publish one delivery of ``(topic, payload)`` rows.

        If ``delivery_no`` is ``None``, the rows are a backlog from earlier deliveries, identified
        by their ``delivery_no`` column.
        """

    def refused(self, topics: Sequence[str]) -> list[str]:
        """Return the ``topics`` currently known to be unwritable, or all of them in an outage."""

    def next_delivery(self) -> int:
        """Return the latest delivery number plus one, or 0 if there is none."""

    def subscribe(
        self, symbols: DataFrame, checkpoint: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        """Subscribe to the topics for ``symbols`` as a single stream.

        ``start`` applies only to the first run with a given ``checkpoint``. A restart resumes from
        the checkpoint, so it also reads messages that arrived while the stream was stopped.
        """


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet, partitioned by topic. Supports only one publisher at a time.

    Attributes:
        batch_bytes: Maximum bytes read per micro-batch, or ``None`` for no limit.
        schema: The message schema, with the partition column last.
    """

    spark: SparkSession
    path: str
    batch_bytes: int | None = None
    schema: str = MESSAGE_SCHEMA

    @classmethod
    def of(cls, table: Table) -> FolderTopics:
        """Wrap a message table with a different layout, for reading only."""
        return cls(table.spark, table.path, schema=table.schema)

    @property
    def table(self) -> Table:
        """The table containing the messages of all topics."""
        return Table(self.spark, self.path, self.schema)

    def read(self) -> DataFrame:
        """Read all messages."""
        return self.table.read()

    def stream(self) -> DataFrame:
        """Read existing and newly added messages as a single stream."""
        return self.table.stream(self.batch_bytes)

    def publish(self, messages: DataFrame, delivery_no: int | None) -> None:
        """Publish a delivery idempotently: a retry appends only the missing messages."""
        self._check_layout()
        if delivery_no is not None:
            messages = messages.withColumn("delivery_no", lit(delivery_no))
        row_index = monotonically_increasing_id().bitwiseAND(_ROW_MASK)
        if delivery_no is None or not self._first_attempt(delivery_no):
            existing_df = self._held(messages)
            dedup_cols = ["topic", "delivery_no", "payload"]
            messages = messages.select(dedup_cols).exceptAll(
                existing_df.select(dedup_cols)
            )
            (next_index,) = existing_df.agg(
                F.max(col("offset_no").bitwiseAND(_ROW_MASK)) + 1
            ).first()
            row_index += next_index or 0
        # Each task acts as one partition of its topics; a skewed topic is split across tasks.
        records = messages.hint("rebalance", "topic").withColumns(
            {
                "partition_no": spark_partition_id(),
                "offset_no": row_index
                + shiftleft(col("delivery_no").cast("long"), _ROW_BITS),
                "broker_time": current_timestamp(),
            }
        )
        writer = (
            records.select(*self.table.columns)
            .write.partitionBy("topic")
            .mode("append")
        )
        writer.option(_JOB_ATTEMPT_ID_KEY, secrets.randbits(31)).parquet(self.path)

    def refused(self, topics: Sequence[str]) -> list[str]:
        """Return the topics whose directory cannot be created or written to."""
        root = Folder(self.spark, self.path)
        if not root.takes_files():
            return list(topics)
        return [
            topic
            for topic in topics
            if not root.partition("topic", topic).takes_files()
        ]

    def next_delivery(self, if_empty: int = 0) -> int:
        """See :meth:`Topics.next_delivery`. Only recordings, which lack markers, require a scan."""
        if started_deliveries := self._attempts.values("delivery"):
            return max(map(int, started_deliveries)) + 1
        root = Folder(self.spark, self.path)
        if not root.is_file() and not root.find("[!._]*"):
            return if_empty
        (latest_delivery,) = self.read().agg(F.max("delivery_no")).first()
        return if_empty if latest_delivery is None else latest_delivery + 1

    def subscribe(
        self, symbols: DataFrame, checkpoint: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        """See :meth:`Topics.subscribe`."""
        messages = filter_subscribed(self.stream(), symbols)
        if _validate_starting_offsets(start) == "earliest":
            return messages
        first_delivery = Folder(self.spark, checkpoint).settled_number(
            "first_delivery", lambda: self.next_delivery(if_empty=_LOWEST_DELIVERY)
        )
        return messages.filter(col("delivery_no") >= first_delivery)

    @property
    def _attempts(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_attempts")

    @cached_property
    def _own_notes(self) -> RunFolderTracker:
        return RunFolderTracker(self.spark)

    def _first_attempt(self, delivery_no: int) -> bool:
        """Return whether a delivery is newer than all started ones, writing a marker if so."""
        if any(
            int(started) >= delivery_no for started in self._attempts.values("delivery")
        ):
            return False
        marker = self._attempts.child(f"delivery={delivery_no}")
        marker.create()
        self._own_notes.add_version("delivery", marker.path)
        return True

    def _check_layout(self) -> None:
        """Reject a directory layout in which readers would miss existing or new messages."""
        root = Folder(self.spark, self.path)
        if root.child("_spark_metadata").exists():
            raise ValueError(
                f"{self.path} has a commit log that would hide new messages"
            )
        if not self._attempts.exists() and set(root.find("[!._]*")) - set(
            root.find("topic=*")
        ):
            raise ValueError(
                f"{self.path} holds files that the topics' folders would hide"
            )

    def _held(self, messages: DataFrame) -> DataFrame:
        """Read the stored rows in the delivery range of ``messages``, pruned to their topics."""
        topics, min_delivery, max_delivery = messages.agg(
            collect_set("topic"), F.min("delivery_no"), F.max("delivery_no")
        ).first()
        existing_df = self.table.create().read().filter(col("topic").isin(topics))
        return existing_df.filter(
            col("delivery_no").between(lit(min_delivery), lit(max_delivery))
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka topics with at-least-once publishing. Requires Spark's Kafka connector.

    Attributes:
        servers: Comma-separated bootstrap servers.
        settings: Additional connector options, such as those for authentication.
    """

    spark: SparkSession
    servers: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, delivery_no: int | None) -> None:
        """Publish a batch; Kafka assigns partitions and offsets itself."""
        records = messages.select("topic", col("payload").alias("value"))
        records.write.format("kafka").options(**self._connection()).mode(
            "append"
        ).save()

    def refused(self, topics: Sequence[str]) -> list[str]:
        """Return the topics with invalid Kafka names, or all of them if no broker is reachable."""
        for server in self.servers.split(","):
            host, _, port = server.strip().rpartition(":")
            with suppress(OSError), socket.create_connection(
                (host, port), _CONNECT_TIMEOUT_SECONDS
            ):
                return [
                    topic
                    for topic in topics
                    if not _KAFKA_TOPIC_PATTERN.fullmatch(topic)
                ]
        return list(topics)

    def next_delivery(self) -> int:
        """Return 0, as Kafka does not track delivery numbers."""
        return 0

    def subscribe(
        self, symbols: DataFrame, checkpoint: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        """See :meth:`Topics.subscribe`. Spark checkpoints the starting offsets itself."""
        # Collect the topics (one per tracked symbol), as the connector expects them in a string.
        topics = sorted(
            topic for (topic,) in topics_for_symbols(symbols).distinct().collect()
        )
        options = {
            "subscribe": ",".join(topics),
            "startingOffsets": _validate_starting_offsets(start),
            # Without this, a single task would read a high-volume symbol's entire partition.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self._connection(),
        }
        return _as_messages(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.settings}


def open_topics(
    spark: SparkSession,
    address: str,
    settings: Mapping[str, str] | None = None,
    batch_bytes: int | None = None,
) -> Topics:
    """Open Kafka for ``kafka://host:port[,host:port]``, otherwise file-based topics at that path."""
    if address.startswith("kafka://"):
        return KafkaTopics(spark, address.removeprefix("kafka://"), settings or {})
    Folder(spark, address).create()
    return FolderTopics(spark, address, batch_bytes)


def _as_messages(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema. Kafka has no deliveries, so ``delivery_no`` is 0."""
    return records.select(
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("broker_time"),
        col("value").alias("payload"),
        "topic",
        lit(0).alias("delivery_no"),
    )


def _validate_starting_offsets(start: str) -> str:
    if start not in ("latest", "earliest"):
        raise ValueError(f"start must be 'latest' or 'earliest', not {start!r}")
    return start
