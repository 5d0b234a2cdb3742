"""The transaction topic: Kafka in production, a Parquet folder elsewhere.

A topic is named by a :class:`Topic`. With ``bootstrap_servers`` set, reads
and writes go through Spark's Kafka source and sink (the
``spark-sql-kafka-0-10`` package must be on the classpath). Without it the
topic is a folder of Parquet files holding Kafka's record columns, which
lets the same jobs run where no broker exists.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.operators.topic import EARLIEST, LATEST, between
from cardflow.schema import TOPIC_SCHEMA

Bound = str | datetime | dict[int, int | str | datetime]

#: What Kafka calls the ends of a partition among offsets, and a time after all records.
CODES = {EARLIEST: -2, LATEST: -1}
FAR = 2**53
HEADERS = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))


@dataclass(frozen=True)
class Topic:
    """``partitions`` is needed to read a Kafka topic from an offset or time per partition."""
    name: str
    bootstrap_servers: str | None = None
    path: str | None = None
    options: dict = field(default_factory=dict)
    partitions: int | None = None

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None


def _bound(topic: Topic, edge: str, bound: Bound) -> dict[str, str]:
    """Kafka source options for one edge, 'starting' or 'ending', of a read."""
    if isinstance(bound, str):
        return {f"{edge}Offsets": bound}
    if isinstance(bound, datetime):
        return {f"{edge}Timestamp": str(_millis(bound))}
    if topic.partitions is None:
        raise ValueError("Kafka wants every partition of the topic named: set its number of partitions")
    whole = EARLIEST if edge == "starting" else LATEST
    at = {p: bound.get(p, whole) for p in range(topic.partitions)}
    if not any(isinstance(x, datetime) for x in at.values()):
        return {f"{edge}Offsets": json.dumps({topic.name: {str(p): CODES.get(x, x) for p, x in at.items()}})}
    if any(isinstance(x, int) for x in at.values()):
        raise ValueError("one read takes offsets or times, not both")
    # A time before or after all records stands for the ends of a partition.
    times = {str(p): _millis(x) if isinstance(x, datetime) else 0 if x == EARLIEST else FAR for p, x in at.items()}
    return {f"{edge}OffsetsByTimestamp": json.dumps({topic.name: times})}


def _millis(at: datetime) -> int:
    return round(at.astimezone(timezone.utc).timestamp() * 1000)


def kafka_range(topic: Topic, starting: Bound = EARLIEST, ending: Bound | None = LATEST) -> dict[str, str]:
    """The Kafka source's options for a read between two bounds; a stream has no ``ending``.

    A bound is 'earliest', 'latest', a time, or one of these or an offset for each partition.
    Partitions that aren't named are read from their start or to their end.
    """
    options = _bound(topic, "starting", starting) | (_bound(topic, "ending", ending) if ending is not None else {})
    if any("Timestamp" in name for name in options if name.startswith("starting")):
        # Nothing sent since that time: read what comes, as an offset would.
        options["startingOffsetsByTimestampStrategy"] = "latest"
    return options


def _kafka(reader, topic: Topic, options: dict[str, str]) -> DataFrame:
    settings = {"kafka.bootstrap.servers": topic.bootstrap_servers, "subscribe": topic.name, "includeHeaders": "true"}
    records = reader.format("kafka").options(**settings, **options, **topic.options).load()
    return records.withColumnRenamed("timestampType", "timestamp_type")


def read_topic(spark: SparkSession, topic: Topic, starting: Bound = EARLIEST, ending: Bound = LATEST) -> DataFrame:
    """A bounded batch read of the topic's records, with their headers; see :func:`kafka_range` for the bounds."""
    if topic.is_kafka:
        return _kafka(spark.read, topic, kafka_range(topic, starting, ending))
    records = spark.read.schema(T.StructType([*TOPIC_SCHEMA.fields, T.StructField("headers", HEADERS)])).parquet(topic.path)
    return between(records, starting, ending)


def read_topic_stream(spark: SparkSession, topic: Topic, starting: Bound = EARLIEST,
                      max_per_trigger: int | None = None) -> DataFrame:
    """The topic as a streaming DataFrame with Kafka's record columns."""
    if topic.is_kafka:
        limit = {"maxOffsetsPerTrigger": str(max_per_trigger)} if max_per_trigger else {}
        return _kafka(spark.readStream, topic, kafka_range(topic, starting, None) | limit)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(topic.path)


def write_topic(messages: DataFrame, topic: Topic) -> None:
    """Send ``value`` (and ``key`` and ``headers``, null when absent) as one message per row.

    Kafka assigns partitions and offsets; the file form appends one Parquet
    part per task with the write time as the record timestamp.
    """
    key = messages["key"] if "key" in messages.columns else F.lit(None).cast(T.BinaryType())
    headers = messages["headers"] if "headers" in messages.columns else F.lit(None).cast(HEADERS)
    sent = messages.select(key.alias("key"), messages["value"].cast(T.BinaryType()).alias("value"), headers.alias("headers"))
    if topic.is_kafka:
        settings = {"kafka.bootstrap.servers": topic.bootstrap_servers, "topic": topic.name}
        sent.write.format("kafka").options(**settings, **topic.options).save()
        return
    rows = sent.select(
        F.lit(topic.name).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
        "key", "value", "headers",
    )
    rows.write.mode("append").parquet(topic.path)
