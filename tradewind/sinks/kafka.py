"""Kafka sink. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from pyspark.sql import DataFrame


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write rows with a ``value`` and an optional ``key`` to a topic, waiting for acks from all in-sync replicas."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.acks": "all",
    }
    messages.write.format("kafka").options(**options).save()
