"""Warehouse data quality checks: 37 key checks on the staging relations and marts, and five business rules."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.quality import rules
from tillwise.quality.keys import (
    PRIMARY_KEY,
    ColumnConstraint,
    check_relationship,
    check_unique,
    count_constraint_violations,
    foreign_key,
    primary_key,
)
from tillwise.session import run_concurrently
from tillwise.shop import MODELS, STAGING, Shop
from tillwise.sources.literals import create_literal_table
from tillwise.sources.scratch import checkpoint


class Check(NamedTuple):
    """Identifier of a check in the quality report. `column_name` is empty for business rules."""

    relation: str
    check_name: str
    column_name: str = ""


class BusinessRule(NamedTuple):
    """A function that returns violating rows, and its input relations. Reported under the first input."""

    name: str
    violations: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    @property
    def check(self) -> Check:
        return Check(self.inputs[0], self.name)


PRIMARY_KEYS = {
    "stg_sessions": "website_session_id",
    "stg_pageviews": "website_pageview_id",
    "stg_products": "product_id",
    "stg_orders": "order_id",
    "stg_order_items": "order_item_id",
    "stg_refunds": "order_item_refund_id",
    "dim_products": "product_id",
    "fct_sessions": "website_session_id",
    "fct_orders": "order_id",
    "fct_order_items": "order_item_id",
    "fct_refunds": "order_item_refund_id",
}

FOREIGN_KEYS = (
    foreign_key("stg_pageviews", "website_session_id", "stg_sessions"),
    foreign_key("stg_orders", "website_session_id", "stg_sessions"),
    foreign_key("stg_orders", "primary_product_id", "stg_products"),
    foreign_key("stg_order_items", "order_id", "stg_orders"),
    foreign_key("stg_order_items", "product_id", "stg_products"),
    foreign_key("stg_refunds", "order_item_id", "stg_order_items"),
    foreign_key("fct_orders", "website_session_id", "fct_sessions"),
    foreign_key("fct_order_items", "order_id", "fct_orders"),
    foreign_key("fct_refunds", "order_item_id", "fct_order_items"),
)

ORDER_RULES = (
    BusinessRule(
        "order_total", rules.check_order_totals, ("fct_orders", "fct_order_items")
    ),
    BusinessRule(
        "primary_product",
        rules.check_primary_product,
        ("fct_orders", "fct_order_items"),
    ),
    BusinessRule(
        "one_primary_item", rules.check_one_primary_item, ("fct_order_items",)
    ),
)
REFUND_RULE = BusinessRule(
    "refund_within_price",
    rules.check_refund_within_price,
    ("fct_refunds", "fct_order_items"),
)
LANDING_RULE = BusinessRule(
    "landing_page", rules.check_session_has_landing_page, ("fct_sessions",)
)
RULES = (*ORDER_RULES, REFUND_RULE, LANDING_RULE)

KEY_CONSTRAINTS = (
    *(primary_key(relation, column) for relation, column in PRIMARY_KEYS.items()),
    *FOREIGN_KEYS,
)
SESSION_FACT_KEY = primary_key("fct_sessions", PRIMARY_KEYS["fct_sessions"])

# The staging relation each mart takes its keys and amounts from. It is checked instead if the mart is not materialized.
PROXY_RELATIONS = {
    "dim_products": "stg_products",
    "fct_sessions": "stg_sessions",
    "fct_orders": "stg_orders",
    "fct_order_items": "stg_order_items",
    "fct_refunds": "stg_refunds",
}

# The output column of `count_constraint_violations` that each key check reports.
VIOLATION_COLUMNS = {
    "not_null": "nulls",
    "unique": "repeated_values",
    "relationships": "orphans",
}


def _get_key_checks(constraint: ColumnConstraint) -> list[Check]:
    # Foreign keys pass through to the marts unchanged, so they are only checked for nulls in staging.
    names = (
        ["not_null"]
        if constraint.kind == PRIMARY_KEY or constraint.relation in STAGING
        else []
    )
    names.append("unique" if constraint.kind == PRIMARY_KEY else "relationships")
    return [Check(constraint.relation, name, constraint.column_name) for name in names]


CHECKS = (
    *(check for key in KEY_CONSTRAINTS for check in _get_key_checks(key)),
    *(rule.check for rule in RULES),
)


def quality_report(
    shop: Shop,
    among: Collection[str] = tuple(MODELS),
    business_rules: Sequence[BusinessRule] = RULES,
) -> DataFrame:
    """Return one row per check with its violation count, skipping checks that need relations outside `among`."""
    keys = [
        key for key in KEY_CONSTRAINTS if key.relation in among and key.parent in among
    ]
    applicable_rules = [
        rule for rule in business_rules if all(name in among for name in rule.inputs)
    ]
    counts = reduce(
        DataFrame.unionByName, _count_violations(shop, keys, applicable_rules)
    )
    return counts.withColumn("passed", F.col("violations") == 0)


def _count_violations(
    shop: Shop, keys: list[ColumnConstraint], pending_rules: list[BusinessRule]
) -> Iterator[DataFrame]:
    """Yield violation counts, batching checks that read the same tables. The default checks never compute a mart."""
    proxies = {} if shop.stores_marts else PROXY_RELATIONS

    def get_inputs(rule: BusinessRule) -> list[DataFrame]:
        supports_proxies = rule in (*ORDER_RULES, REFUND_RULE)
        return [
            shop[proxies.get(name, name) if supports_proxies else name]
            for name in rule.inputs
        ]

    if proxies and SESSION_FACT_KEY in keys:
        counts = rules.count_session_fact_violations(
            *[shop[name] for name in MODELS["fct_sessions"].inputs]
        )
        yield _unpivot_check_counts(
            counts,
            [
                *_get_key_checks(SESSION_FACT_KEY),
                *(rule.check for rule in pending_rules if rule == LANDING_RULE),
            ],
        )
        keys, pending_rules = [key for key in keys if key != SESSION_FACT_KEY], [
            rule for rule in pending_rules if rule != LANDING_RULE
        ]
    if set(ORDER_RULES) <= set(pending_rules):
        yield _unpivot_check_counts(
            rules.count_order_violations(*get_inputs(ORDER_RULES[0])),
            [rule.check for rule in ORDER_RULES],
        )
        pending_rules = [rule for rule in pending_rules if rule not in ORDER_RULES]
    for rule in pending_rules:
        yield _unpivot_check_counts(
            rule.violations(*get_inputs(rule)).agg(F.count("*").alias(rule.name)),
            [rule.check],
        )
    if keys:
        yield _check_key_constraints(shop, keys, proxies)


def _unpivot_check_counts(counts: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Unpivot a single row with one count column per check name into one row per check."""
    rows = [
        F.struct(*map(F.lit, check), F.col(check.check_name).alias("violations"))
        for check in checks
    ]
    return counts.select(F.inline(F.array(*rows))).toDF(*Check._fields, "violations")


def _check_key_constraints(
    shop: Shop, keys: Sequence[ColumnConstraint], proxies: Mapping[str, str]
) -> DataFrame:
    def resolve_proxies(key: ColumnConstraint) -> ColumnConstraint:
        relation, parent = (
            proxies.get(name, name) for name in (key.relation, key.parent)
        )
        return key._replace(relation=relation, parent=parent)

    resolved_keys = list(dict.fromkeys(map(resolve_proxies, keys)))
    counts = count_constraint_violations(
        {key.relation: shop[key.relation] for key in resolved_keys}, resolved_keys
    )
    checks = create_literal_table(
        counts.sparkSession,
        [
            (*check, resolve_proxies(key).relation)
            for key in keys
            for check in _get_key_checks(key)
        ],
        "relation string, check_name string, column_name string, tested string",
    )
    violations = F.coalesce(
        *[
            F.when(F.col("check_name") == name, F.col(column))
            for name, column in VIOLATION_COLUMNS.items()
        ]
    )
    results = checks.join(
        counts.withColumnRenamed("relation", "tested"), ["tested", "column_name"]
    )
    return results.select(*Check._fields, violations.alias("violations"))


def find_duplicate_keys(shop: Shop) -> DataFrame:
    """Return the duplicate primary key values for every failed `unique` check."""
    keys = {
        relation: shop[relation].select(column)
        for relation, column in PRIMARY_KEYS.items()
    }

    def find_duplicates(relation: str) -> DataFrame:
        # `check_unique` sizes its input before reading it, so checkpoint marts that need a join to run it only once.
        needs_join = not shop.stores_marts and len(MODELS[relation].inputs) > 1
        values = checkpoint(keys[relation]) if needs_join else keys[relation]
        column = PRIMARY_KEYS[relation]
        return check_unique(values, column).select(
            F.lit(relation).alias("relation"), F.lit(column).alias("column_name"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(keys["stg_sessions"].sparkSession, find_duplicates, keys),
    )


def find_orphaned_rows(shop: Shop) -> DataFrame:
    """Return the source rows that fail a `relationships` check on the staging relations."""
    orphans = (
        check_relationship(
            shop[relation], column, shop[parent], PRIMARY_KEYS[parent]
        ).select(
            F.lit(STAGING[relation].inputs[0]).alias("child_table"),
            F.lit(column).alias("column_name"),
            F.col(PRIMARY_KEYS[relation]).alias("child_id"),
            F.col(column).alias("missing_key"),
        )
        for relation, column, _, parent in FOREIGN_KEYS
        if relation in STAGING
    )
    return reduce(DataFrame.unionByName, orphans)
