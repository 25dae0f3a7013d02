"""Consumers and streams that find nothing to read return empty tables, not errors."""
from feedlake.sources.topics import TopicStore
from feedlake.streaming.consumer import consume_available, replay_topics


def test_topic_without_records_yet(spark, work):
    store = TopicStore.parquet(f"{work}/topics")
    read = consume_available(spark, store, ["mkt.new"], "readers", f"{work}/out", f"{work}/groups")
    assert read.columns == ["topic", "partition", "offset", "timestamp", "key", "value"] and read.count() == 0
    assert replay_topics(spark, store, ["mkt.new"], f"{work}/replay", f"{work}/checkpoint").count() == 0
