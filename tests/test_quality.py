"""Each data quality check passes on clean data and detects the violation it targets."""

from __future__ import annotations

import pytest

from tests import shops
from tests.shops import usd
from tests.support import (
    assert_same_rows,
    run_duckdb,
    get_physical_plan,
    rows,
    statement,
)
from tillwise import open_shop
from tillwise.quality import keys, queries, rules
from tillwise.quality.warehouse import PRIMARY_KEYS, RULES, BusinessRule, quality_report
from tillwise.shop import MARTS, VIEWS
from tillwise.sources.literals import create_literal_table


def get_failed_checks(spark, folder: str) -> dict[str, int]:
    report = queries.quality_report(spark, folder).collect()
    assert len(report) == 42
    return {
        f"{check.relation} {check.check_name}": check.violations
        for check in report
        if not check.passed
    }


def test_clean_data_passes_all_checks(spark, tidy_shop):
    assert get_failed_checks(spark, tidy_shop) == {}


@pytest.mark.parametrize(
    "table, key, fault, failed",
    [
        ("shop_orders", 1, {"price_usd": usd(80.01)}, []),
        ("shop_orders", 1, {"price_usd": usd(80.02)}, ["fct_orders order_total"]),
        ("shop_orders", 2, {"website_session_id": 1}, ["fct_sessions unique"]),
        (
            "shop_orders",
            2,
            {"website_session_id": 9},
            ["stg_orders relationships", "fct_orders relationships"],
        ),
        (
            "order_items",
            2,
            {"is_primary_item": 2},
            ["fct_order_items one_primary_item", "fct_orders primary_product"],
        ),
        (
            "order_item_refunds",
            1,
            {"refund_amount_usd": usd(30.02)},
            ["fct_refunds refund_within_price"],
        ),
        (
            "website_pageviews",
            9,
            {"website_session_id": None},
            ["stg_pageviews not_null", "fct_sessions landing_page"],
        ),
        ("website_pageviews", 9, {"website_pageview_id": 8}, ["stg_pageviews unique"]),
        (
            "products",
            3,
            {"product_id": None},
            ["stg_products not_null", "dim_products not_null"],
        ),
    ],
)
def test_invalid_value_fails_only_expected_checks(
    spark, tmp_path, table, key, fault, failed
):
    folder = shops.write(
        tmp_path, shops.update_row(shops.make_clean_tables(), table, key, **fault)
    )
    assert get_failed_checks(spark, folder) == dict.fromkeys(failed, 1)


def test_report_on_source_tables_builds_no_marts_and_prunes_url_column(
    spark, awkward_shop
):
    plan = get_physical_plan(queries.quality_report(spark, awkward_shop))
    assert plan.count("FileScan") == 13
    assert "pageview_url" not in plan + get_physical_plan(
        queries.check_session_has_landing_page(spark, awkward_shop)
    )


def test_report_violation_counts_match_individual_rules(spark, awkward_shop):
    shop = open_shop(spark, awkward_shop)
    expected = [
        (rule.name, rule.violations(*[shop[name] for name in rule.inputs]).count())
        for rule in RULES
    ]
    assert_same_rows(
        quality_report(shop)
        .where("column_name = ''")
        .select("check_name", "violations"),
        expected,
    )


def test_missing_primary_item_is_detected_only_when_orders_are_provided(
    spark, tmp_path
):
    shop = open_shop(
        spark,
        shops.write(
            tmp_path,
            shops.update_row(
                shops.make_clean_tables(), "order_items", 3, is_primary_item=0
            ),
        ),
    )
    assert rows(rules.check_one_primary_item(shop["fct_order_items"])) == []
    assert rows(
        rules.check_one_primary_item(shop["fct_order_items"], shop["fct_orders"])
    ) == [(2, 0)]


def test_report_supports_custom_business_rules(spark, tidy_shop):
    large_order_rule = BusinessRule(
        "large_order", lambda orders: orders.where("price_usd > 50"), ("fct_orders",)
    )
    report = quality_report(
        open_shop(spark, tidy_shop),
        among=["fct_orders"],
        business_rules=[large_order_rule],
    )
    assert rows(report.where("not passed")) == [
        ("fct_orders", "large_order", "", 1, False)
    ]


def test_nulls_fail_not_null_but_pass_unique_and_relationship_checks(spark):
    values = create_literal_table(spark, zip([1, 1, 1, 2, None, None]), "id long")
    assert rows(keys.check_unique(values, "id")) == [(1, 3)]
    assert rows(keys.check_not_null(values, "id")) == [(None, "id")] * 2
    assert rows(keys.check_relationship(values, "id", spark.range(2), "id")) == [(2,)]


def test_foreign_key_check_requires_parent_primary_key(spark):
    with pytest.raises(ValueError, match="primary key of parents"):
        keys.count_constraint_violations(
            {"children": spark.range(1)},
            [keys.foreign_key("children", "id", "parents")],
        )


@pytest.mark.parametrize("shop", ["awkward_shop", "empty_shop"])
def test_catalog_profiles_every_mart_column(spark, request, shop):
    folder = request.getfixturevalue(shop)
    profiles = {
        (row.relation, row.column_name): row
        for row in queries.warehouse_catalog(spark, folder).collect()
    }
    assert profiles["fct_refunds", "order_item_id"].points_to == "fct_order_items"
    assert sum(row.is_key for row in profiles.values()) == len(PRIMARY_KEYS)
    for mart in MARTS:
        reference = run_duckdb(folder, statement(mart))
        columns, records = [
            column[0] for column in reference.description
        ], reference.fetchall()
        for index, column in enumerate(columns):
            profile = profiles.pop((mart, column))
            values = [record[index] for record in records if record[index] is not None]
            assert (profile.row_count, profile.nulls) == (
                len(records),
                len(records) - len(values),
            )
            assert profile.approx_values == pytest.approx(len(set(values)), rel=0.05)
            if values and profile.data_type not in ("boolean", "timestamp_ntz"):
                assert (profile.lowest, profile.highest) == (
                    str(min(values)),
                    str(max(values)),
                )
    assert {relation for relation, _ in profiles} == set(VIEWS)
