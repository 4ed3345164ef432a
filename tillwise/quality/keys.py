"""Uniqueness, not-null and foreign key checks that list violations or count them all in a single pass."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.hot_keys import find_hot_keys
from tillwise.operators.tallies import count_by_key
from tillwise.operators.task_sizes import spread, compute_task_count
from tillwise.sources.literals import create_literal_table

PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"
REQUIRED = "required"

# Broadcast the parent table if it is at most a tenth of the target task size.
BROADCAST_WEIGHT = 10

# Most rows have a primary key and one foreign key.
KEYS_PER_ROW = 2


class ColumnConstraint(NamedTuple):
    """A not-null or key constraint. Keys are also non-null, and `parent` is the relation whose IDs they hold."""

    relation: str
    column_name: str
    kind: str = REQUIRED
    parent: str | None = None


def primary_key(relation: str, column: str) -> ColumnConstraint:
    return ColumnConstraint(relation, column, PRIMARY_KEY, relation)


def foreign_key(relation: str, column: str, parent: str) -> ColumnConstraint:
    return ColumnConstraint(relation, column, FOREIGN_KEY, parent)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return (key_value, occurrences) for each duplicated non-null value."""
    values = df.select(F.col(column).alias("key_value")).where(
        F.col("key_value").isNotNull()
    )
    return count_by_key(
        values,
        "key_value",
        {"occurrences": F.count("*")},
        F.col("occurrences") > 1,
        compute_task_count(df),
    )


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null value in `columns`, with the null column's name in `column_name`."""
    null_columns = F.array_compact(
        F.array(*[F.when(F.col(column).isNull(), column) for column in columns])
    )
    return df.withColumn("column_name", F.explode(null_columns))


def check_relationship(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows whose non-null `column` has no matching `parent_key` in `parent_df`.

    A small parent table is broadcast. Otherwise only the hot keys are broadcast, and the remaining rows use a
    shuffle join with a task count based on the input size.
    """
    non_null_df = child_df.where(F.col(column).isNotNull())
    parent_keys = parent_df.select(F.col(parent_key).alias(column))

    def find_orphans(df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return df.join(keys_df, column, "left_anti").select(child_df.columns)

    if compute_task_count(parent_df, weight=BROADCAST_WEIGHT) <= 1:
        return find_orphans(non_null_df, F.broadcast(parent_keys))
    num_tasks = compute_task_count(child_df, parent_df)
    is_hot_key = F.col(column).isin(list(find_hot_keys(child_df, column)))
    non_hot_orphans = find_orphans(
        spread(non_null_df.where(~is_hot_key), num_tasks, column),
        spread(parent_keys, num_tasks, column),
    )
    return non_hot_orphans.union(
        find_orphans(
            non_null_df.where(is_hot_key),
            F.broadcast(parent_keys.where(is_hot_key).distinct()),
        )
    )


def count_constraint_violations(
    relations: Mapping[str, DataFrame],
    constraints: Sequence[ColumnConstraint],
    num_tasks: int | None = None,
) -> DataFrame:
    """Count each column's `nulls`, `orphans` (foreign keys), `repeated_values` and `surplus_rows` (primary keys).

    All keys must be integers, and `constraints` must include the primary key of every parent. Each relation is
    shuffled once and never joined: a primary key and the foreign keys that reference it are counted together in
    one skew-resistant `count_by_key`. If `num_tasks` is omitted, the relations' rows are counted first.
    """
    slots = _assign_column_slots(constraints)
    relation_names = dict.fromkeys(constraint.relation for constraint in constraints)
    if num_tasks is None:
        num_tasks = compute_task_count(
            *[relations[name] for name in relation_names], weight=KEYS_PER_ROW
        )

    def tag_value(constraint: ColumnConstraint) -> Column:
        group, slot = slots[constraint]
        value = F.col(constraint.column_name)
        is_key = constraint.kind != REQUIRED
        fields = {
            "group": F.lit(group),
            "seat": F.lit(slot),
            "value": (value if is_key else F.lit(None)).cast("long"),
        }
        return F.when(
            F.lit(is_key) | value.isNull(),
            F.struct(*[field.alias(name) for name, field in fields.items()]),
        )

    tagged_dfs = (
        relations[name].select(
            F.inline(
                F.array(
                    *[
                        tag_value(constraint)
                        for constraint in constraints
                        if constraint.relation == name
                    ]
                )
            )
        )
        for name in relation_names
    )
    values = reduce(DataFrame.unionByName, tagged_dfs).where(F.col("group").isNotNull())
    max_slot = max(slot for _, slot in slots.values())
    counts_by_slot = {
        f"seat_{slot}": F.count_if(F.col("seat") == slot)
        for slot in range(max_slot + 1)
    }
    row_count = F.col("rows")
    primary_key_count = F.col("seat_0")
    is_null = F.col("value").isNull()
    is_duplicate = ~is_null & (F.col("seat") == 0) & (row_count > 1)
    violations = (
        count_by_key(
            values,
            "value",
            counts_by_slot,
            is_null | (primary_key_count != 1),
            num_tasks,
            within=["group"],
        )
        .select(
            "group",
            "value",
            primary_key_count.alias("owners"),
            F.posexplode(F.array(*counts_by_slot)).alias("seat", "rows"),
        )
        .groupBy("group", "seat")
        .agg(
            F.sum(F.when(is_null, row_count)).alias("nulls"),
            F.sum(F.when(~is_null & (F.col("owners") == 0), row_count)).alias(
                "orphans"
            ),
            F.count_if(is_duplicate).alias("repeated_values"),
            F.sum(F.when(is_duplicate, row_count - 1)).alias("surplus_rows"),
        )
    )
    constraints_df = create_literal_table(
        violations.sparkSession,
        [
            (
                *slots[constraint],
                constraint.relation,
                constraint.column_name,
                constraint.kind,
            )
            for constraint in constraints
        ],
        "group int, seat int, relation string, column_name string, kind string",
    )
    return (
        constraints_df.join(violations, ["group", "seat"], "left")
        .drop("group", "seat")
        .fillna(0)
    )


def _assign_column_slots(
    constraints: Sequence[ColumnConstraint],
) -> dict[ColumnConstraint, tuple[int, int]]:
    """Assign each column a (group, slot). A primary key takes slot 0 and shares its group with its foreign keys."""
    groups = list(
        dict.fromkeys(constraint.parent or constraint for constraint in constraints)
    )
    group_sizes: Counter[int] = Counter()
    slots = {}
    for constraint in sorted(
        constraints, key=lambda constraint: constraint.kind != PRIMARY_KEY
    ):
        group = groups.index(constraint.parent or constraint)
        if constraint.kind == FOREIGN_KEY and not group_sizes[group]:
            raise ValueError(
                f"{constraint.relation}.{constraint.column_name} needs the primary key of {constraint.parent}."
            )
        slots[constraint] = (group, group_sizes[group])
        group_sizes[group] += 1
    return slots
