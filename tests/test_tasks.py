"""Tests that steps buffering rows in memory scale by adding tasks, keeping task size bounded."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from tests.history import executions, plans
from tests.rows import listing, sale, write_exports, write_data_dir
from tillbook.operators import tasks
from tillbook.plans.refresh import full_refresh, publish_star
from tillbook.session import using

TASK_ROWS = 50
N_LINES = 12 * TASK_ROWS

# Jobs that write a fact table, mapped to the table's directory name.
FACT_WRITERS = {
    "audit_table_counts": "fact_sales",
    "ranking_report": "fact_sales",
    "warehouse_acceptance": "fact_sales",
    "warehouse_fault_report": "fact_sales",
    "fact_sales": "fact_sales",
    "incremental_fact_load": "monthly_fact",
    "publish_dashboard": "fact_sales",
}

# Jobs that aggregate a stored fact table, mapped to the grouping keys whose cardinality grows with it.
FACT_READERS = {
    "ranking_report": ("sales_date", "brand", "vendor_no"),
    "publish_dashboard": ("group_by", "group_key", "date_fk"),
    "warehouse_acceptance": ("fk_name", "key_value"),
    "warehouse_fault_report": ("fk_name", "key_value"),
    "audit_orphan_keys": ("fk_name", "key_value"),
}


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(tasks, "TASK_ROWS", TASK_ROWS)


@pytest.mark.parametrize("n_files", [1, 40])
def test_shuffles_only_when_files_cannot_be_split(spark, output_dir, n_files):
    spark.range(40 * TASK_ROWS, numPartitions=n_files).write.parquet(output_dir)
    with using(spark, {"spark.sql.files.openCostInBytes": "1"}):
        original_conf = spark.conf.getAll
        with tasks.in_bounded_tasks(spark.read.parquet(output_dir)) as df, executions(
            spark
        ) as sql_executions:
            ids, partition_ids = zip(*df.select("id", spark_partition_id()).collect())
        assert spark.conf.getAll == original_conf
    assert sorted(ids) == list(range(40 * TASK_ROWS))
    assert max(map(partition_ids.count, set(partition_ids))) <= 2 * TASK_ROWS
    assert ("Exchange" in plans(sql_executions)) == (n_files == 1)


@pytest.fixture
def many_products(tmp_path):
    """Create a data directory with a distinct product on every sales line."""
    sales, catalog = zip(
        *((sale(brand=brand), listing(brand)) for brand in range(N_LINES))
    )
    unbounded_scope = {"scope_id": 1, "date_from": None, "date_to": None}
    return write_data_dir(
        tmp_path / "data",
        retail_sales=sales,
        price_catalog=catalog,
        report_scopes=[unbounded_scope],
    )


def test_full_refresh_writes_compressed_files_in_bounded_tasks(
    spark, tmp_path, output_dir, no_broadcast
):
    sales = [sale(brand=brand) for brand in range(N_LINES)]
    full_refresh(
        spark, write_exports(tmp_path / "exports", retail_sales=sales), output_dir
    )
    for table_dir in ("silver/sales", "gold/fact_sales"):
        footers = [
            pq.read_metadata(path)
            for path in Path(output_dir, table_dir).rglob("*.parquet")
        ]
        assert sum(footer.num_rows for footer in footers) == N_LINES
        assert max(footer.num_rows for footer in footers) <= 2 * TASK_ROWS
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}
