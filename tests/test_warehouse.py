"""Test the persisted output of full and resumed refreshes, gated builds and CSV export loads."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import shops
from tests.shops import csv_line, usd
from tests.support import assert_same_rows, get_physical_plan, rows
from tillwise import Shop, Warehouse, open_shop
from tillwise.plans import queries
from tillwise.plans.export_load import LoadRejected, load_exports
from tillwise.plans.outcomes import ChecksFailed
from tillwise.plans.publishing import publish, register_warehouse
from tillwise.plans.refresh import Refresh, open_sources
from tillwise.quality import queries as quality
from tillwise.reports import queries as reports
from tillwise.schemas import SOURCE_TABLES
from tillwise.shop import MARTS, MODELS, SEQUENCES, Model
from tillwise.sources.parquet import (
    MissingTable,
    materialize_table,
    read_table,
    list_stored_versions,
    list_superseded_versions,
)


def get_file_mtimes(folder: Path) -> set[tuple[Path, int]]:
    return {
        (path, path.stat().st_mtime_ns) for path in folder.rglob("*") if path.is_file()
    }


def unreachable(name: str):
    raise ConnectionError(f"{name} cannot be read")


@pytest.fixture(scope="module")
def built(spark, awkward_shop, tmp_path_factory) -> Path:
    target = tmp_path_factory.mktemp("warehouse")
    Refresh(
        open_sources(spark, awkward_shop),
        Warehouse(spark, str(target), partition_by_month=True),
    ).run()
    return target


def test_snapshot_matches_source_and_replaces_previous_snapshot(
    spark, awkward_shop, tidy_shop, tmp_path
):
    for folder, tables in (
        (awkward_shop, shops.make_edge_case_tables()),
        (tidy_shop, shops.make_clean_tables()),
    ):
        queries.snapshot_raw_tables(spark, folder, str(tmp_path / "new"))
        for name in SOURCE_TABLES:
            assert_same_rows(
                Warehouse(spark, str(tmp_path / "new"))[name], tables[name]
            )


def test_snapshot_rejects_own_raw_layer_as_source(spark, built):
    with pytest.raises(ValueError, match="own raw area"):
        queries.snapshot_raw_tables(spark, f"file:{built}/raw/", str(built))


def test_publish_makes_all_relations_queryable_by_name(spark, built, awkward_shop):
    publish(Warehouse(spark, str(built)))
    for name in MODELS:
        assert_same_rows(
            spark.sql(f"SELECT * FROM {name}").drop("event_month"),
            rows(open_shop(spark, awkward_shop)[name]),
        )


def test_publish_is_lazy_and_views_handle_stored_hot_keys(
    spark, sliced, awkward_shop, tmp_path
):
    queries.snapshot_raw_tables(spark, awkward_shop, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    status_tracker = spark.sparkContext.statusTracker()
    last_job_id = max(status_tracker.getJobIdsForGroup())
    published = publish(warehouse)
    assert max(status_tracker.getJobIdsForGroup()) == last_job_id
    assert warehouse.hot_keys("website_pageviews") and warehouse.hot_keys("shop_orders")
    for name in SEQUENCES:
        assert published[name].dtypes == warehouse[name].dtypes
        assert_same_rows(published[name], rows(warehouse[name]))


def test_catalog_exposes_latest_tables_and_views_to_other_sessions(
    spark, built, tidy_shop, tmp_path
):
    def get_row_counts() -> list[int]:
        other_session = spark.newSession()
        names = (
            "fct_orders",
            "dim_products",
            "stg_sessions",
            "sequenced_orders",
            "funnel_steps",
        )
        return [other_session.table(f"shop.{name}").count() for name in names]

    for _ in range(2):
        register_warehouse(Warehouse(spark, str(built)), "shop")
    assert get_row_counts() == [120, 9, 150, 120, 9]
    Refresh(
        open_sources(spark, tidy_shop),
        Warehouse(spark, str(tmp_path / "it's new")),
        database="shop",
    ).run()
    assert get_row_counts() == [3, 3, 6, 3, 7]


def test_refresh_writes_column_descriptions_for_all_relations(spark, built, tidy_shop):
    catalog_df = read_table(spark, f"{built}/audit", "catalog")
    shop = open_shop(spark, tidy_shop)
    documented_df = catalog_df.where(F.length("description") > 0).select(
        "relation", "column_name", "data_type"
    )
    assert_same_rows(
        documented_df,
        [(name, *column) for name in MODELS for column in shop[name].dtypes],
    )


def test_month_filter_prunes_partitions(spark, built):
    march_df = Warehouse(spark, str(built))["fct_orders"].where(
        "event_month = '2024-03-01'"
    )
    assert "PartitionFilters: [isnotnull(event_month" in get_physical_plan(march_df)
    assert rows(march_df.select(F.month("ordered_at")).distinct()) == [(3,)]


def test_empty_partitioned_mart_is_readable(spark, empty_shop, tmp_path):
    Warehouse(spark, str(tmp_path), partition_by_month=True).store_mart(
        "fct_refunds", open_shop(spark, empty_shop)["fct_refunds"]
    )
    assert (
        open_shop(spark, str(tmp_path))["fct_refunds"]
        .where("event_month is not null")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "report",
    [
        reports.channel_roi_by_month,
        reports.funnel_dropoff,
        reports.conversion_moving_average,
        reports.refund_risk_by_product,
        reports.ltv_by_first_product,
    ],
)
def test_warehouse_reports_match_source_and_are_read_only(
    spark, built, awkward_shop, report
):
    mtimes_before = get_file_mtimes(built)
    assert rows(report(spark, str(built))) == rows(report(spark, awkward_shop))
    assert get_file_mtimes(built) == mtimes_before


@pytest.mark.parametrize(
    "report", [reports.traffic_cube, reports.landing_page_performance]
)
def test_warehouse_session_reports_scan_only_fct_sessions(
    spark, built, awkward_shop, report
):
    report_df = report(spark, str(built))
    assert all("/marts/fct_sessions" in file for file in report_df.inputFiles())
    assert_same_rows(report_df, rows(report(spark, awkward_shop)))


def test_strict_rerun_replaces_tables_before_raising_on_failed_checks(
    spark, tidy_shop, tmp_path
):
    target = str(tmp_path / "warehouse")
    Refresh(open_sources(spark, tidy_shop), Warehouse(spark, target)).run(strict=True)
    invalid_source = shops.write(
        tmp_path,
        shops.update_row(
            shops.make_clean_tables(), "shop_orders", 1, price_usd=usd(81)
        ),
    )
    with pytest.raises(ChecksFailed, match="fct_orders order_total"):
        Refresh(open_sources(spark, invalid_source), Warehouse(spark, target)).run(
            strict=True
        )
    assert spark.sql("SELECT sum(revenue_usd) FROM fct_sessions").first()[0] == usd(141)
    report_df = read_table(spark, f"{target}/audit", "quality_report")
    assert dict(rows(report_df.groupBy("passed").count())) == {True: 41, False: 1}


def test_reports_use_previous_data_after_failed_snapshot_until_resume_completes(
    spark, tidy_shop, tmp_path
):
    target = str(tmp_path / "warehouse")
    source = tmp_path / "source"
    queries.refresh_warehouse(spark, tidy_shop, target)
    shops.write(source, shops.make_edge_case_tables())
    (source / "website_pageviews.parquet").write_text("Corrupted for the test.")
    with pytest.raises(Exception, match="website_pageviews"):
        queries.refresh_warehouse(spark, str(source), target)
    assert_same_rows(
        open_shop(spark, target)["website_pageviews"],
        shops.make_clean_tables()["website_pageviews"],
    )
    assert rows(reports.channel_roi_by_month(spark, target)) == rows(
        reports.channel_roi_by_month(spark, tidy_shop)
    )

    Refresh(
        open_sources(spark, shops.write(source, shops.make_edge_case_tables())),
        Warehouse(spark, target),
        resume=True,
    ).run()
    assert rows(reports.funnel_dropoff(spark, target)) == rows(
        reports.funnel_dropoff(spark, str(source))
    )


def test_reads_ignore_incomplete_versions_and_have_snapshot_isolation(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(Exception, match="disk full"):
        materialize_table(
            spark.range(99).where("id < 98 or raise_error('disk full') is null"),
            folder,
            "stock",
        )
    with pytest.raises(MissingTable):
        read_table(spark, folder, "stock")
    materialize_table(spark.range(1), folder, "stock")
    snapshot_df = read_table(spark, folder, "stock")
    materialize_table(spark.range(2), folder, "stock")
    assert (snapshot_df.count(), read_table(spark, folder, "stock").count()) == (1, 2)
    old_version, current_version = list_stored_versions(spark, folder, "stock")
    superseded_versions = list_superseded_versions(spark, folder, "stock")
    assert (
        old_version in superseded_versions
        and current_version not in superseded_versions
    )


def test_resumed_refresh_rebuilds_only_failed_mart(
    spark, tidy_shop, awkward_shop, tmp_path, monkeypatch
):
    queries.refresh_warehouse(spark, awkward_shop, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setitem(
            MODELS,
            "fct_orders",
            Model(
                lambda orders_df: orders_df.where(F.raise_error("disk full").isNull()),
                ("stg_orders",),
            ),
        )
        queries.refresh_warehouse(spark, tidy_shop, str(tmp_path))
    uncommitted_file = (
        tmp_path / "marts/fct_orders.versions/00000001-half-written/part-0.parquet"
    )
    shops.write_parquet(
        uncommitted_file, "shop_orders", shops.make_clean_tables()["shop_orders"]
    )
    assert open_shop(spark, str(tmp_path))["fct_orders"].count() == 120
    committed_mtimes = get_file_mtimes(tmp_path / "raw") | get_file_mtimes(
        tmp_path / "marts/fct_sessions.versions"
    )

    summary_df = Refresh(
        Shop(unreachable), Warehouse(spark, str(tmp_path)), resume=True
    ).run(strict=True)

    assert dict(rows(summary_df.select("relation", "built_in_run"))) == dict.fromkeys(
        MARTS, 2
    ) | {"fct_orders": 3}
    assert committed_mtimes <= get_file_mtimes(tmp_path)
    for name in MARTS:
        assert_same_rows(
            open_shop(spark, str(tmp_path))[name],
            rows(open_shop(spark, tidy_shop)[name]),
        )


def test_gated_build_skips_only_models_downstream_of_failure(
    spark, tidy_shop, tmp_path
):
    target = tmp_path / "warehouse"
    assert {
        row.status
        for row in queries.gated_warehouse_build(
            spark, tidy_shop, str(target)
        ).collect()
    } == {"built"}
    assert read_table(spark, f"{target}/audit", "quality_report").count() == 42
    session_mtimes_before = get_file_mtimes(target / "marts/fct_sessions.versions")

    tables = shops.update_row(
        shops.make_clean_tables(), "website_pageviews", 9, website_session_id=404
    )
    tables = shops.update_row(tables, "products", 3, product_name="Delta")
    statuses_df = queries.gated_warehouse_build(
        spark, shops.write(tmp_path, tables), str(target)
    )

    expected_unbuilt = [
        ("fct_sessions", "skipped", None),
        ("sequenced_pageviews", "skipped", None),
        ("stg_pageviews", "failed", 1),
    ]
    assert_same_rows(statuses_df.where("status != 'built'"), expected_unbuilt)
    assert (
        get_file_mtimes(target / "marts/fct_sessions.versions")
        == session_mtimes_before
        != set()
    )
    assert (
        not Warehouse(spark, str(target))["dim_products"]
        .where("product_name = 'Delta'")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "table, key, fault, skipped",
    [
        ("shop_orders", 1, {"price_usd": usd(81)}, []),
        (
            "website_pageviews",
            9,
            {"website_session_id": 404},
            ["fct_sessions", "fct_orders relationships"],
        ),
        (
            "order_items",
            2,
            {"product_id": 404},
            [
                "fct_order_items",
                "fct_refunds re",
                "fct_orders order_total",
                "fct_orders primary_product",
            ],
        ),
    ],
)
def test_gated_build_reports_outcome_of_every_check(
    spark, tmp_path, table, key, fault, skipped
):
    source = shops.write(
        tmp_path, shops.update_row(shops.make_clean_tables(), table, key, **fault)
    )
    expected = []
    for *check, violations, passed in quality.quality_report(spark, source).collect():
        is_skipped = " ".join(check).startswith(tuple(skipped))
        outcome = (
            ("skipped", None)
            if is_skipped
            else ("passed" if passed else "failed", violations)
        )
        expected.append((*check, *outcome))
    assert len(expected) == 42
    assert_same_rows(queries.gated_check_outcomes(spark, source), expected)


def export_csv_files(folder: Path, **extra_files: list[str]) -> str:
    """Write the clean tables as CSV using every supported naming pattern, plus `extra_files` (name to lines)."""
    file_names = {
        "shop_orders": "orders",
        "website_pageviews": "website_pageviews/day=3/part 1",
        "website_sessions": "products/website_sessions_2024-02",
        "products": "products_1",
    }
    valid_files = {
        file_names.get(name, name): list(map(csv_line, shops.make_clean_tables()[name]))
        for name in SOURCE_TABLES
    }
    for name, lines in (valid_files | extra_files).items():
        path = folder / f"{name}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(["header", *lines]))
    return str(folder)


# Synthetic invalid records. Rejections cascade: a malformed product orphans its order, which orphans its item.
BAD_FILES = {
    "products_2": [
        "4,soon,Delta",
        "5,,Epsilon",
        "001,2024-01-01 00:00:00,Second Alpha",
    ],
    "orders_2": ["9,2024-01-01 00:00:00,1,1,4,1,1.00,1.00"],
    "order_items_2": ["9,2024-01-01 00:00:00,9,1,1,1.00,1.00"],
}


def test_load_keeps_valid_records_and_quarantines_invalid_with_reason(spark, tmp_path):
    target = str(tmp_path / "tables")
    counts_df = load_exports(
        spark, export_csv_files(tmp_path / "orders", **BAD_FILES), target
    )
    assert ("products", 6, 3, 1, 1, 1, 0) in rows(counts_df)
    for name in SOURCE_TABLES:
        assert_same_rows(
            read_table(spark, target, name), shops.make_clean_tables()[name]
        )
    rejected_df = read_table(spark, target, "rejected_records").withColumn(
        "file_name", F.substring_index("file_name", "/", -1)
    )
    assert_same_rows(
        rejected_df,
        [
            ("products", "products_2.csv", 2, BAD_FILES["products_2"][0], "malformed"),
            (
                "products",
                "products_2.csv",
                3,
                BAD_FILES["products_2"][1],
                "missing_value",
            ),
            (
                "products",
                "products_2.csv",
                4,
                BAD_FILES["products_2"][2],
                "duplicate_key",
            ),
            ("shop_orders", "orders_2.csv", 2, BAD_FILES["orders_2"][0], "orphan"),
            (
                "order_items",
                "order_items_2.csv",
                2,
                BAD_FILES["order_items_2"][0],
                "orphan",
            ),
        ],
    )


def test_strict_load_replaces_tables_only_if_no_records_are_rejected(spark, tmp_path):
    target = shops.write(tmp_path / "tables", shops.make_edge_case_tables())
    with pytest.raises(LoadRejected, match="'products': 3"):
        load_exports(
            spark, export_csv_files(tmp_path / "bad", **BAD_FILES), target, strict=True
        )
    assert_same_rows(
        read_table(spark, target, "products"), shops.make_edge_case_tables()["products"]
    )

    load_exports(spark, export_csv_files(tmp_path / "good"), target, strict=True)
    assert_same_rows(
        read_table(spark, target, "products"), shops.make_clean_tables()["products"]
    )
    assert read_table(spark, target, "rejected_records").isEmpty()


def test_load_without_export_files_raises_and_preserves_tables(spark, tmp_path):
    target = shops.write(tmp_path, shops.make_clean_tables())
    with pytest.raises(LoadRejected, match="No file"):
        load_exports(spark, target, target)
    assert read_table(spark, target, "products").count() == 3


def test_strict_load_raises_on_unmatched_file_or_missing_table_and_preserves_tables(
    spark, tmp_path
):
    target = shops.write(tmp_path / "tables", shops.make_edge_case_tables())
    with pytest.raises(LoadRejected, match="1 files belong to no table"):
        load_exports(
            spark,
            export_csv_files(tmp_path / "orders", notes=["a stray line"]),
            target,
            strict=True,
        )
    (unmatched_file,) = (
        read_table(spark, target, "delivered_files")
        .where("table_name is null")
        .collect()
    )
    assert unmatched_file.file_name.endswith("/notes.csv")

    (tmp_path / "partial").mkdir()
    (tmp_path / "partial/products.csv").write_text("header\n")
    with pytest.raises(LoadRejected, match="No file came for website_sessions"):
        load_exports(spark, str(tmp_path / "partial"), target, strict=True)
    for name in SOURCE_TABLES:
        assert read_table(spark, target, name).count() == len(
            shops.make_edge_case_tables()[name]
        )


def test_missing_funnel_lookup_raises_unless_default_is_enabled(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "warehouse"
    for name in SOURCE_TABLES:
        shops.write_parquet(
            source / f"{name}.parquet", name, shops.make_clean_tables()[name]
        )
    with pytest.raises(MissingTable, match="funnel_steps"):
        reports.funnel_dropoff(spark, str(source))
    with pytest.raises(MissingTable, match="funnel_steps"):
        queries.refresh_warehouse(spark, str(source), str(target))
    assert not (target / "raw").exists()
    assert (
        open_sources(spark, str(source), default_funnel=True)["funnel_steps"].count()
        == 7
    )
