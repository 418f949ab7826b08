"""Helpers for inspecting a job's SQL execution history, including sampling queries and intermediate writes."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_PARQUET_SCAN_NODE = "Scan parquet"


@contextmanager
def executions(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the queries executed inside the block."""
    n_before = _get_status_store(spark).executionsCount()
    queries = []
    yield queries
    status_store = _get_status_store(spark)
    queries.extend(
        _items(status_store.executionsList(n_before, status_store.executionsCount()))
    )


def count_table_scans(spark: SparkSession, queries: list, table: str) -> int:
    """Count how many times the queries scanned ``table``."""
    return sum(
        f"/{table}.parquet]" in scan.desc()
        for query in queries
        for scan in _get_plan_nodes(spark, query, _PARQUET_SCAN_NODE)
    )


def plans(queries: list) -> str:
    """Return the physical plans of the queries as a single string."""
    return "\n".join(query.physicalPlanDescription() for query in queries)


def count_scanned_rows(spark: SparkSession, queries: list) -> int:
    """Count the rows the queries read from Parquet files."""
    return _sum_metric(spark, queries, _PARQUET_SCAN_NODE, "number of output rows")


def count_shuffled_rows(spark: SparkSession, queries: list) -> int:
    """Count the shuffle records written by the queries."""
    return _sum_metric(spark, queries, "Exchange", "shuffle records written")


def count_broadcast_rows(spark: SparkSession, queries: list) -> int:
    """Count the rows broadcast by the queries."""
    return _sum_metric(spark, queries, "BroadcastExchange", "number of output rows")


def _sum_metric(
    spark: SparkSession, queries: list, node_prefix: str, metric_name: str
) -> int:
    total = 0
    for query in queries:
        values = {
            entry._1(): entry._2()
            for entry in _items(
                _get_status_store(spark).executionMetrics(query.executionId())
            )
        }
        metrics = (
            metric
            for node in _get_plan_nodes(spark, query, node_prefix)
            for metric in _items(node.metrics())
        )
        counts = (
            values.get(metric.accumulatorId(), "0")
            for metric in metrics
            if metric.name() == metric_name
        )
        total += sum(int(re.sub(r"\D", "", count)) for count in counts)
    return total


def _get_status_store(spark: SparkSession):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return spark._jsparkSession.sharedState().statusStore()


def _get_plan_nodes(spark: SparkSession, query, node_prefix: str) -> list:
    nodes = _items(_get_status_store(spark).planGraph(query.executionId()).allNodes())
    return [node for node in nodes if node.name().startswith(node_prefix)]


def _items(collection) -> Iterator:
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()
