"""Loaders shared by the reports: each reads one landed topic table of a data
folder and returns the validated rows the reports start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hosiery.session import table_path
from hosiery.sources import changes, orders, sales
from hosiery.sources.topics import read_landed

SALE_TOPIC_TABLE = "sale_messages"
SUPPLIER_TOPIC_TABLE = "supplier_changes"
SOCK_TOPIC_TABLE = "sock_changes"
ORDER_TOPIC_TABLE = "order_messages"


def sale_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, table_path(data_dir, SALE_TOPIC_TABLE))


def sale_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed sales, each message once, with their measures."""
    return sales.sale_facts(sale_messages(spark, data_dir))


def supplier_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, table_path(data_dir, SUPPLIER_TOPIC_TABLE))


def supplier_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.supplier_events(supplier_messages(spark, data_dir))


def sock_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, table_path(data_dir, SOCK_TOPIC_TABLE))


def sock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.sock_events(sock_messages(spark, data_dir))


def order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, table_path(data_dir, ORDER_TOPIC_TABLE))


def order_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_payloads(order_messages(spark, data_dir))
