"""Publish the exchange feed to one topic per tracked symbol."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from tickloom.operators.messages import encode_trades
from tickloom.operators.trades import filter_tracked
from tickloom.session import cached
from tickloom.sources.files import Folder
from tickloom.sources.table import Table
from tickloom.sources.topics import Topics
from tickloom.streaming.runner import StreamJob

log = logging.getLogger(__name__)


class DeadLetterQueue:
    """Messages that a collector failed to publish, stored under its checkpoint."""

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        schema = "topic string, payload binary, delivery_no int"
        self._kept = Table(
            spark, f"{checkpoint}/unsent", schema, ("delivery_no",)
        ).create()
        self._resent = Table(
            spark, f"{checkpoint}/resent", "topic string, through int"
        ).create()

    def read(self) -> DataFrame:
        """Return the messages that are pending replay."""
        high_water_marks = (
            self._resent.read().groupBy("topic").agg(F.max("through").alias("through"))
        )
        is_pending = isnull("through") | (col("delivery_no") > col("through"))
        return (
            self._kept.read()
            .join(high_water_marks, "topic", "left")
            .filter(is_pending)
            .drop("through")
        )

    def keep(self, messages: DataFrame, delivery_no: int) -> None:
        """Add a delivery's failed messages to the queue."""
        self._kept.write_sized(messages, delivery_no)

    def mark_sent(self, messages: DataFrame) -> None:
        """Mark each topic as replayed through its highest delivery number in ``messages``."""
        high_water_marks = messages.groupBy("topic").agg(
            F.max("delivery_no").alias("through")
        )
        self._resent.append(high_water_marks, regroup=True)


def collector_job(
    feed: DataFrame, symbols: DataFrame, topics: Topics, checkpoint: str
) -> StreamJob:
    """Build a job that publishes the feed rows of tracked symbols as is, without validation.

    Publish failures never stop the job or block other topics, however many topics fail. They are
    logged, and the messages go to the :class:`DeadLetterQueue` for :func:`replay_dead_letters`.
    """
    spark = feed.sparkSession
    dead_letters = DeadLetterQueue(spark, checkpoint)
    # Batch ids restart at 0 with a new checkpoint, but delivery numbers must not be reused.
    first_delivery_no = Folder(spark, checkpoint).settled_number(
        "first_delivery", topics.next_delivery
    )
    failed_topics: list[str] = []

    def publish_batch(messages: DataFrame, batch_id: int) -> None:
        delivery_no = first_delivery_no + batch_id
        failed_topics[:] = _try_publish(
            topics, messages, delivery_no, suspects=failed_topics
        )
        if failed_topics:
            dead_letters.keep(
                messages.filter(col("topic").isin(failed_topics)), delivery_no
            )
            log.error(
                "delivery %d: kept the messages for %s", delivery_no, failed_topics
            )

    return StreamJob(
        encode_trades(filter_tracked(feed, symbols)), publish_batch, checkpoint
    )


def replay_dead_letters(
    spark: SparkSession, topics: Topics, checkpoint: str
) -> list[str]:
    """Republish the dead letters under ``checkpoint`` and return the topics that still fail.

    All pending messages are published together with their original delivery numbers. Messages for
    failing topics stay queued for the next run.
    """
    dead_letters = DeadLetterQueue(spark, checkpoint)
    pending = dead_letters.read()
    failed_topics = _try_publish(topics, pending, None, suspects=[])
    dead_letters.mark_sent(pending.filter(~col("topic").isin(failed_topics)))
    if failed_topics:
        log.error("still keeping the messages for %s", failed_topics)
    return failed_topics


def _try_publish(
    topics: Topics, messages: DataFrame, delivery_no: int | None, suspects: list[str]
) -> list[str]:
    """Publish to every available topic and return the topics that failed.

    After a failure, the sink is checked for unavailable topics (all of them during an outage).
    Failures it does not report are isolated by recursively bisecting the topics and retrying.
    There is at most one topic per tracked symbol, so the names are safe to collect to the driver.
    """

    def try_send(df: DataFrame) -> bool:
        try:
            topics.publish(df, delivery_no)
        except Exception as error:
            log.warning("a send failed: %.500s", error)
            return False
        return True

    def isolate_failed_topics(candidates: list[str]) -> list[str]:
        failed_topics = (
            topics.refused(candidates) if len(candidates) > 1 else candidates
        )
        remaining = sorted(set(candidates) - set(failed_topics))
        for subset in (
            [remaining] if failed_topics else [remaining[::2], remaining[1::2]]
        ):
            if subset and not try_send(messages.filter(col("topic").isin(subset))):
                failed_topics = failed_topics + isolate_failed_topics(subset)
        return failed_topics

    skipped_topics = topics.refused(suspects) if suspects else []
    should_publish = ~col("topic").isin(skipped_topics)
    if try_send(messages.filter(should_publish)):
        return skipped_topics
    with cached(messages):
        topic_names = [
            topic
            for (topic,) in messages.filter(should_publish)
            .select("topic")
            .distinct()
            .collect()
        ]
        return sorted(skipped_topics + isolate_failed_topics(topic_names))
