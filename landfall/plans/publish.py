"""Publish rows as JSON sales messages in the stream's envelope format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import shop
from landfall.session import configure, new_workspace
from landfall.sources import tables as T


def publish_messages(messages: DataFrame, out_dir: str) -> None:
    """Append ``(msg_id, value)`` rows as envelopes, stamped with the publish time.

    The folder is what :func:`landfall.sources.messages.read_message_stream`
    reads, so published messages feed the streaming jobs directly.
    """
    (messages.select("msg_id", "value", F.current_timestamp().alias("ts"))
     .write.mode("append").parquet(out_dir))


def rows_to_json_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines as messages (product name and line total), published to a feed folder."""
    configure(spark)
    feed = f"{new_workspace(spark, 'publish')}/messages"
    msgs = shop.json_messages(T.read_table(spark, folder, T.ORDER_LINES),
                              T.read_table(spark, folder, T.SHOP_PRODUCTS))
    publish_messages(msgs, feed)
    return spark.read.parquet(feed).select("msg_id", "value")


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``(msg_id, value)`` rows to a broker topic (needs the Kafka connector)."""
    (messages.select(F.col("msg_id").cast("string").alias("key"), "value")
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())
