"""Test that large shuffles keep the row count per task bounded, however well the data compresses."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, broadcast_rows, finished_tasks, statement
from tillwise import Shop, Warehouse
from tillwise.operators.hot_keys import DEFAULT_HOT_KEY_ROWS, HOT_KEY_ROWS_SETTING
from tillwise.plans.refresh import Refresh
from tillwise.quality import keys, rules
from tillwise.reports.channels import traffic_cube
from tillwise.schemas import SOURCE_TABLES, TABLES, TIMESTAMP
from tillwise.session import temporary_settings
from tillwise.sources.parquet import materialize_table

ROWS_PER_TASK = 2_000
ROWS = 20 * ROWS_PER_TASK


@pytest.fixture(autouse=True)
def small_shares(spark):
    settings = {
        "spark.tillwise.rowsPerTask": str(ROWS_PER_TASK),
        HOT_KEY_ROWS_SETTING: str(ROWS_PER_TASK // 10),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def light_probes(spark, small_shares):
    """Restore the default hot key threshold so that detection uses its normal sampling fraction."""
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: str(DEFAULT_HOT_KEY_ROWS)}):
        yield


def ids(spark, *hot_ids: int | None):
    """Return one row per ID below ROWS, plus 5 * ROWS_PER_TASK rows for each hot ID."""
    df = spark.range(ROWS, numPartitions=20)
    for hot_id in hot_ids:
        df = df.union(
            spark.range(5 * ROWS_PER_TASK, numPartitions=20).select(
                F.lit(hot_id).cast("long")
            )
        )
    return df


def make_large_shop(spark, num_buyers: int = 100) -> Shop:
    """Build a valid shop of ROWS sessions, each with a unique visitor and one pageview; the first `num_buyers` convert."""

    def generate_table(name: str):
        row_count = ROWS if name.startswith("website") else num_buyers
        timestamp = F.lit("2024-01-01 12:00:00")
        return spark.range(row_count, numPartitions=4).select(
            [
                (
                    F.col("id")
                    if column.endswith("_id")
                    else timestamp if dtype == TIMESTAMP else F.lit(1)
                )
                .cast(dtype)
                .alias(column)
                for column, dtype in TABLES[name].columns.items()
            ]
        )

    return Shop(generate_table)


def make_single_product_shop(spark, num_buyers: int) -> Shop:
    """Build a `make_large_shop` variant with one product shared by all orders and a disjoint ID range per table."""
    shop = make_large_shop(spark, num_buyers)
    id_exprs = {
        table.key: F.col(table.key) + index * ROWS
        for index, table in enumerate(SOURCE_TABLES.values())
    }
    id_exprs |= dict.fromkeys(
        ["product_id", "primary_product_id"], F.lit(-1).cast("long")
    )

    def read_remapped_table(name: str):
        df = shop[name].limit(1) if name == "products" else shop[name]
        return df.select(
            [id_exprs.get(column, F.col(column)).alias(column) for column in df.columns]
        )

    return Shop(read_remapped_table)


def max_shuffle_read_records(tasks) -> int:
    return max(task.shuffleReadMetrics().recordsRead() for task in tasks)


def test_relationship_check_bounds_task_size_with_hot_keys(spark):
    child_df = ids(spark, 7, -1, None)
    parent_df = spark.range(2, ROWS).union(spark.range(7, 9))
    orphans_df = keys.check_relationship(child_df, "id", parent_df, "id")
    with finished_tasks(spark) as tasks:
        assert_same_rows(orphans_df, [(0,), (1,), *[(-1,)] * (5 * ROWS_PER_TASK)])
    assert max_shuffle_read_records(tasks) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("kind, as_key", [("long", int), ("string", str)])
def test_uniqueness_check_bounds_task_size_with_hot_keys(spark, kind, as_key):
    keys_df = ids(spark, 7, None).union(spark.range(1)).select(F.col("id").cast(kind))
    duplicates_df = keys.check_unique(keys_df, "id")
    with finished_tasks(spark) as tasks:
        assert_same_rows(
            duplicates_df, [(as_key(0), 2), (as_key(7), 5 * ROWS_PER_TASK + 1)]
        )
    assert max_shuffle_read_records(tasks) <= 3 * ROWS_PER_TASK


def test_fct_orders_does_not_shuffle_sessions_without_orders(spark):
    attributed_orders_df = make_large_shop(spark)["fct_orders"].select(
        "order_id", "utm_source"
    )
    with finished_tasks(spark) as tasks:
        assert_same_rows(
            attributed_orders_df, [(order_id, "1") for order_id in range(100)]
        )
    assert sum(task.shuffleWriteMetrics().recordsWritten() for task in tasks) < 1_000


def test_sequential_ids_compress_to_under_half_a_byte_per_row(spark, tmp_path):
    materialized_df = materialize_table(
        spark.range(ROWS, numPartitions=1), str(tmp_path), "ids"
    )
    assert_same_rows(materialized_df, zip(range(ROWS)))
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < ROWS / 2


def test_constraint_checks_bound_task_size_with_hot_and_null_keys(spark):
    relations = {"parents": ids(spark, 7), "children": ids(spark, 8, -1, None)}
    constraints = [
        keys.primary_key("parents", "id"),
        keys.foreign_key("children", "id", "parents"),
    ]
    violations_df = keys.count_constraint_violations(relations, constraints).drop(
        "column_name", "kind"
    )
    with finished_tasks(spark) as tasks:
        assert_same_rows(
            violations_df,
            [
                ("parents", 0, 0, 1, 5 * ROWS_PER_TASK),
                ("children", 5 * ROWS_PER_TASK, 5 * ROWS_PER_TASK, 0, 0),
            ],
        )
    assert max_shuffle_read_records(tasks) <= 3 * ROWS_PER_TASK


def test_session_fact_checks_bound_task_size(spark):
    input_dfs = (ids(spark, None), ids(spark, 8).where("id > 2"), ids(spark, 7))
    violations_df = rules.count_session_fact_violations(
        *[df.toDF("website_session_id") for df in input_dfs]
    )
    with finished_tasks(spark) as tasks:
        assert_same_rows(violations_df, [(5 * ROWS_PER_TASK, 1, 5 * ROWS_PER_TASK + 3)])
    assert max_shuffle_read_records(tasks) <= 3 * ROWS_PER_TASK


def test_refresh_bounds_task_size_and_restores_session_conf(
    spark, light_probes, tmp_path
):
    original_conf = spark.conf.getAll
    with finished_tasks(spark) as tasks:
        summary_df = Refresh(
            make_large_shop(spark), Warehouse(spark, str(tmp_path))
        ).run(strict=True)
    assert summary_df.where("relation = 'fct_sessions'").first().row_count == ROWS
    assert max_shuffle_read_records(tasks) <= 3 * ROWS_PER_TASK
    assert original_conf.items() <= spark.conf.getAll.items()
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    footers = [
        pq.read_metadata(path) for path in (tmp_path / "raw").rglob("part-*.parquet")
    ]
    assert (
        max(
            footer.row_group(index).num_rows
            for footer in footers
            for index in range(footer.num_row_groups)
        )
        == ROWS_PER_TASK
    )


def test_resumed_refresh_bounds_task_size(spark, light_probes, tmp_path):
    initial_run = Refresh(make_large_shop(spark), Warehouse(spark, str(tmp_path)))
    initial_run.snapshot()
    with finished_tasks(spark) as tasks:
        initial_run.build_marts(["dim_products", "fct_sessions"])
        summary_df = Refresh(
            make_large_shop(spark), Warehouse(spark, str(tmp_path)), resume=True
        ).run(strict=True)
    assert_same_rows(
        summary_df.select("built_in_run", "row_count"),
        [(1, 100), (1, ROWS), *[(2, 100)] * 3],
    )
    assert max_shuffle_read_records(tasks) <= 3 * ROWS_PER_TASK


@pytest.mark.parametrize("finish", [Refresh.run, Refresh.run_gated])
def test_resumed_refresh_broadcasts_products_but_not_highly_compressed_orders(
    spark, monkeypatch, tmp_path, finish
):
    # The join pre-filter is broadcast by design, so scale it to keep its normal ratio to the rows per task.
    monkeypatch.setattr("tillwise.operators.sieve.WORDS", ROWS_PER_TASK // 2)
    num_buyers = 5 * ROWS_PER_TASK
    initial_run = Refresh(
        make_single_product_shop(spark, num_buyers), Warehouse(spark, str(tmp_path))
    )
    initial_run.snapshot()
    # Orders are below the broadcast threshold on disk but above it in memory. The product ID is a hot key.
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "200k",
        HOT_KEY_ROWS_SETTING: str(num_buyers),
    }
    with temporary_settings(spark, thresholds), broadcast_rows(
        spark
    ) as broadcast_row_counts:
        original_conf = spark.conf.getAll
        with finished_tasks(spark) as tasks:
            initial_run.build_marts(["dim_products", "fct_sessions"])
            resumed_run = Refresh(
                initial_run.sources, Warehouse(spark, str(tmp_path)), resume=True
            )
            finish(resumed_run, strict=True)
        assert original_conf.items() <= spark.conf.getAll.items()
        assert (
            spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
            is None
        )
    assert_same_rows(
        resumed_run.summary().select("built_in_run", "row_count"),
        [(1, 1), (1, ROWS), *[(2, num_buyers)] * 3],
    )
    assert 0 < max(broadcast_row_counts) <= ROWS_PER_TASK
    assert max_shuffle_read_records(tasks) <= 3 * ROWS_PER_TASK


def test_traffic_cube_bounds_task_size_with_skewed_user_ids(spark):
    skewed_user_id = F.expr(f"if(user_id < {ROWS // 2}, -1, user_id div 2)")
    cube_df = traffic_cube(
        make_large_shop(spark)
        .session_outcomes()
        .withColumn("user_id", skewed_user_id)
        .localCheckpoint()
    )
    with finished_tasks(spark) as tasks:
        metrics_df = cube_df.select(
            "total_level", "sessions", "visitors", "converted_sessions", "revenue_usd"
        )
        assert_same_rows(
            metrics_df, [(level, ROWS, ROWS // 4 + 1, 100, 100) for level in range(8)]
        )
    assert max_shuffle_read_records(tasks) <= ROWS_PER_TASK
