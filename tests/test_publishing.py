"""Tests that events round-trip through message publishing and decoding."""

import zlib
from collections import defaultdict

from tests.comparing import assert_same_rows
from tests.odd_tables import odd_tables
from tests.tables import add_rows
from tradewind.plans.shop.topics import SHOP_TOPICS
from tradewind.sources.messages import filter_by_topic
from tradewind.sources.tables import read_table
from tradewind.streaming.ingest import topic_ingest_typed
from tradewind.streaming.publishing import events_to_topics


def test_published_events_round_trip(spark, odd_dir, home, like_a_cluster):
    events_to_topics(spark, odd_dir, home)
    decoded_df = topic_ingest_typed(spark, home)
    for topic in SHOP_TOPICS:
        events_df = read_table(spark, odd_dir, topic.events).drop("received_at")
        assert_same_rows(
            filter_by_topic(decoded_df, topic.name).select(*events_df.columns),
            events_df,
        )


def test_key_partitioning_is_stable_across_restarts(spark, data_dir, home):
    for batch_index in range(2):
        add_rows(
            data_dir,
            **{
                topic.events: odd_tables()[topic.events][batch_index::2]
                for topic in SHOP_TOPICS
            }
        )
        report_df = events_to_topics(spark, data_dir, home)

    messages = read_table(spark, home, "topic_messages").collect()
    assert len(messages) == sum(
        len(odd_tables()[topic.events]) for topic in SHOP_TOPICS
    )
    partition_counts = {topic.name: topic.partitions for topic in SHOP_TOPICS}
    sizes_by_partition = defaultdict(list)
    for message in messages:
        assert (
            message.partition_no
            == zlib.crc32(message.msg_key) % partition_counts[message.topic]
        )
        sizes_by_partition[message.topic, message.partition_no].append(
            len(message.msg_value)
        )
    assert_same_rows(
        report_df,
        [
            (*partition, len(sizes), sum(sizes))
            for partition, sizes in sizes_by_partition.items()
        ],
    )
