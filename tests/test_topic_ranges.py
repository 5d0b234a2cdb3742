import datetime as dt
import json

import pytest
from cardflow.sources.topic import Topic, kafka_range, read_topic, write_topic

NOON = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
MILLIS = 1772712000000


def test_kafka_options_name_every_partition():
    topic = Topic("t", bootstrap_servers="broker:9092", partitions=3)
    assert kafka_range(topic) == {"startingOffsets": "earliest", "endingOffsets": "latest"}
    options = kafka_range(topic, {0: "earliest", 2: 7}, {1: 9, 2: "latest"})
    assert json.loads(options["startingOffsets"]) == {"t": {"0": -2, "1": -2, "2": 7}}
    assert json.loads(options["endingOffsets"]) == {"t": {"0": -1, "1": 9, "2": -1}}
    assert kafka_range(topic, "latest", None) == {"startingOffsets": "latest"}


def test_kafka_options_for_times():
    topic = Topic("t", bootstrap_servers="broker:9092", partitions=2)
    assert kafka_range(topic, NOON) == {
        "startingTimestamp": str(MILLIS), "endingOffsets": "latest", "startingOffsetsByTimestampStrategy": "latest"}
    options = kafka_range(topic, {1: NOON}, {0: NOON})
    assert json.loads(options["startingOffsetsByTimestamp"]) == {"t": {"0": 0, "1": MILLIS}}
    assert json.loads(options["endingOffsetsByTimestamp"])["t"]["0"] == MILLIS < json.loads(options["endingOffsetsByTimestamp"])["t"]["1"]
    with pytest.raises(ValueError, match="not both"):
        kafka_range(topic, {0: NOON, 1: 5})
    with pytest.raises(ValueError, match="number of partitions"):
        kafka_range(Topic("t", bootstrap_servers="broker:9092"), {0: 5})


def test_headers_survive_a_topic_folder(spark, tmp_path):
    topic = Topic("t", path=f"{tmp_path}/t")
    write_topic(spark.sql("SELECT 'a' AS value, array(named_struct('key', 'row', 'value', CAST('1' AS BINARY))) AS headers"), topic)
    write_topic(spark.sql("SELECT 'b' AS value"), topic)
    got = sorted((bytes(r.value), r.headers and [tuple(h) for h in r.headers]) for r in read_topic(spark, topic).collect())
    assert got == [(b"a", [("row", b"1")]), (b"b", None)]
