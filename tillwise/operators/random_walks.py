"""Hitting probabilities for absorbing Markov chains, with the same method and accuracy for any graph size.

Let G[a, b] be the expected number of visits to b on a walk from a, divided by b's outflow. The probability of
reaching b from a is G[a, b] / G[b, b]. Self-loops affect neither quantity.

1. Low-degree states are eliminated exactly, many per iteration. Their edges are rerouted, and each requested entry
   of G becomes a sum of terms over the remaining states. This removes chains, lists and the long tail.
2. The remaining states are well connected, so a walk is soon absorbed or mixes (becomes independent of its start).
   Tasks solve them in blocks, using the previous iteration's values for states outside the block (block Jacobi),
   until either condition holds within TOLERANCE.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import or_zero
from tillwise.operators.contraction import select_nodes_to_contract
from tillwise.operators.timeline import row_number, with_window_measures
from tillwise.sources.literals import create_literal_table
from tillwise.sources.scratch import checkpoint, release_checkpoints

log = logging.getLogger(__name__)

MAX_BYPASSES = 24
BLOCK_STATES = 512
TOLERANCE = 2e-14


def compute_hitting_probabilities(
    transitions: DataFrame,
    absorbing_states: Sequence[str],
    questions: DataFrame,
    block_states: int = BLOCK_STATES,
) -> DataFrame:
    """Return (state, goal, chance): the probability of reaching the goal from the state for each row of `questions`.

    `transitions` holds distinct (state, next_state, moves) counts. Walks follow transitions in proportion to their
    counts until they reach one of the `absorbing_states`. Every state must lead to an absorbing state. A goal can
    be transient or absorbing.
    """
    edges = transitions.selectExpr(
        "state as source", "next_state as target", "double(moves) as weight"
    )
    edges = checkpoint(edges.where(F.col("source") != F.col("target")))
    entries = questions.select(
        F.explode(F.array("state", "goal")).alias("state"), "goal"
    ).distinct()
    # An entry is the sum of its terms, factor * G[row, column]. A term with a null row and column is a constant.
    terms = checkpoint(
        entries.selectExpr("*", "state as row", "goal as column", "double(1) as factor")
    )
    for iteration in count(1):
        if (
            nodes := select_nodes_to_contract(edges, MAX_BYPASSES, seed=iteration)
        ) is None:
            break
        log.debug("Eliminating states, pass %d", iteration)
        stale_checkpoints, (edges, terms) = (edges, terms, nodes), _eliminate_states(
            nodes, edges, terms
        )
        release_checkpoints(*stale_checkpoints)

    solution = _solve(
        edges, absorbing_states, terms.select("column").dropna(), block_states
    )
    value = F.when(F.col("row").isNull(), 1.0).otherwise(F.col("value"))
    grouped_terms = terms.join(solution, ["row", "column"], "left").groupBy(
        "state", "goal"
    )
    entries = checkpoint(
        grouped_terms.agg(F.sum(F.col("factor") * value).alias("visits"))
    )
    release_checkpoints(edges, terms, solution)
    diagonal = entries.where(F.col("state") == F.col("goal")).selectExpr(
        "goal", "visits as own_visits"
    )
    joined = questions.join(entries, ["state", "goal"], "left").join(
        diagonal, "goal", "left"
    )
    probability = F.least(or_zero(F.col("visits") / F.col("own_visits")), F.lit(1.0))
    return joined.select("state", "goal", probability.alias("chance"))


def _eliminate_states(
    nodes: DataFrame, edges: DataFrame, terms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Eliminate `nodes` from the edges and terms. No subtraction is used, which avoids cancellation error."""
    endpoints_expr = "stack(2, source, target, true, target, source, false) as (node, neighbour, leaves)"
    outflow = F.sum(F.when(F.col("leaves"), F.col("weight"))).over(
        Window.partitionBy("node")
    )
    incident = checkpoint(
        edges.selectExpr(endpoints_expr, "weight")
        .join(nodes, "node")
        .withColumn("outflow", outflow)
    )
    shares = incident.withColumn("share", F.col("weight") / F.col("outflow"))
    out_edges, in_edges = (
        shares.where(side).select("node", "neighbour", "share")
        for side in ("leaves", "not leaves")
    )

    def substitute(
        df: DataFrame, node_col: str, neighbours: DataFrame, weight_col: str
    ) -> DataFrame:
        joined = df.join(neighbours, F.col(node_col) == F.col("node"), "left")
        replacement = F.when(F.col("node").isNull(), F.col(node_col)).otherwise(
            F.col("neighbour")
        )
        scaled = F.col(weight_col) * F.coalesce("share", F.lit(1.0))
        return joined.withColumns({node_col: replacement, weight_col: scaled}).select(
            df.columns
        )

    rerouted = substitute(
        edges.join(nodes.toDF("source"), "source", "anti"),
        "target",
        out_edges,
        "weight",
    )
    rerouted = rerouted.where(F.col("source") != F.col("target")).groupBy(
        "source", "target"
    )

    outflows = incident.selectExpr(
        "node as row", "node as column", "outflow"
    ).distinct()
    first_visits = terms.join(outflows, ["row", "column"]).selectExpr(
        "state", "goal", "factor / outflow as factor"
    )
    later_visits = substitute(
        substitute(terms, "row", out_edges, "factor"), "column", in_edges, "factor"
    )
    visits = later_visits.unionByName(first_visits, allowMissingColumns=True).groupBy(
        "state", "goal", "row", "column"
    )

    edges = checkpoint(rerouted.agg(F.sum("weight").alias("weight")))
    terms = checkpoint(visits.agg(F.sum("factor").alias("factor")))
    release_checkpoints(incident)
    return edges, terms


def _solve(
    edges: DataFrame,
    absorbing_states: Sequence[str],
    columns: DataFrame,
    block_states: int,
) -> DataFrame:
    """Solve for the given columns of G and return them as checkpointed (row, column, value) rows.

    A null column holds the fraction of walks not yet absorbed.

    Blocks group states with similar outflow, so the high-traffic states, where walks cycle longest, are solved
    together. Block boundaries shift between iterations so that no fixed boundary slows convergence.
    """
    outflows = (
        edges.groupBy("source")
        .agg((-F.sum("weight")).alias("quietness"))
        .withColumn("graph", F.lit(0))
    )
    ranks = with_window_measures(
        outflows, "graph", ["quietness", "source"], place=row_number()
    ).select("source", "place")
    ranks = checkpoint(ranks)
    ranked_edges = checkpoint(
        edges.join(ranks, "source").join(
            ranks.toDF("target", "target_place"), "target", "left"
        )
    )
    unit_vectors = checkpoint(
        columns.distinct().selectExpr("column as row", "column", "double(1) as value")
    )
    absorbing_units = unit_vectors.join(
        create_literal_table(edges.sparkSession, zip(absorbing_states), "row string"),
        "row",
        "semi",
    )
    transient_units = unit_vectors.join(ranks.toDF("row", "place"), "row")
    # Each task solves one block for about as many columns as the block has states.
    num_buckets = max(1, math.ceil(unit_vectors.count() / block_states))

    values = baseline = checkpoint(
        absorbing_units.union(ranks.selectExpr("source", "null", "double(1)"))
    )
    for iteration in count():
        log.debug("Solving blocks, pass %d", iteration + 1)
        offset = iteration % 2 * (block_states // 2) - 1
        block, target_block = (
            F.floor((F.col(rank_col) + offset) / block_states)
            for rank_col in ("place", "target_place")
        )
        rhs = (
            ranked_edges.where(~block.eqNullSafe(target_block))
            .join(values.withColumnRenamed("row", "target"), "target")
            .selectExpr("source as row", "column", "weight * value as value", "place")
            .unionByName(transient_units)
            .groupBy(
                block.alias("block"),
                F.pmod(F.hash("column"), num_buckets).alias("slab"),
                "row",
                "column",
            )
            .agg(F.sum("value").alias("value"))
        )
        block_edges = ranked_edges.withColumns(
            {
                "block": block,
                "slab": F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))),
            }
        )
        cogrouped = block_edges.groupBy("block", "slab").cogroup(
            rhs.groupBy("block", "slab")
        )
        solution = cogrouped.applyInPandas(
            _make_block_solver(), "row string, column string, value double"
        )
        previous = values
        values = checkpoint(solution.union(absorbing_units))
        all_absorbed = values.where(
            F.col("column").isNull() & (F.col("value") > TOLERANCE)
        ).isEmpty()
        limit = values if all_absorbed else None
        if not all_absorbed and previous is not baseline:
            limit = _extrapolate(values, baseline)
            release_checkpoints(previous, baseline)
            baseline = values
        if limit is not None:
            release_checkpoints(ranks, ranked_edges, unit_vectors)
            return limit


def _extrapolate(values: DataFrame, baseline: DataFrame) -> DataFrame | None:
    """Return the limit of the values if the walks have mixed, otherwise None. `baseline` is two iterations old.

    Walks have mixed when, in each column, every state has the same increase per absorbed walk. That rate then
    holds for all later iterations, so it can be applied to the unabsorbed walks regardless of their length.
    """
    value = F.col("value")
    is_unabsorbed = F.col("column").isNull()
    combined = values.unionByName(
        baseline.withColumnRenamed("value", "old"), allowMissingColumns=True
    )
    combined = checkpoint(
        combined.groupBy("row", "column").agg(
            *[or_zero(F.sum(c)).alias(c) for c in ("value", "old")]
        )
    )
    absorption = combined.where(is_unabsorbed).selectExpr(
        "row", "value as under_way", "old - value as ended"
    )
    gains = (
        combined.where(~is_unabsorbed)
        .withColumn("gain", value - F.col("old"))
        .join(absorption, "row", "left")
    )

    gain = F.col("gain")
    absorbed = F.col("ended")
    margin = TOLERANCE * (F.col("under_way") + F.col("ended"))
    lower_bound = F.max(F.try_divide(gain - TOLERANCE * value, absorbed + margin))
    upper_bound = F.min(
        F.when(absorbed > margin, (gain + TOLERANCE * value) / (absorbed - margin))
    )
    is_uniform = (F.count("ended") == absorption.count()) & (lower_bound <= upper_bound)
    rate = F.when(or_zero(lower_bound) <= 0, 0.0).when(
        is_uniform, F.try_divide(F.sum(gain), F.sum(absorbed))
    )
    rates = checkpoint(gains.groupBy("column").agg(rate.alias("rate")))
    extrapolated = (value + or_zero("under_way") * F.col("rate")).alias("value")
    has_converged = rates.where(F.col("rate").isNull()).isEmpty()
    limit = (
        checkpoint(gains.join(rates, "column").select("row", "column", extrapolated))
        if has_converged
        else None
    )
    release_checkpoints(combined, rates)
    return limit


def _make_block_solver():
    """Return the solver as a closure, which is serialized by value so executors do not need this package installed."""

    def solve_block(edges: pd.DataFrame, rhs_entries: pd.DataFrame) -> pd.DataFrame:
        source_idx, states = pd.factorize(edges["source"])
        target_idx = states.get_indexer(edges["target"])
        weights = edges["weight"].to_numpy()
        coefficients = np.diag(np.bincount(source_idx, weights))
        coefficients[source_idx[target_idx >= 0], target_idx[target_idx >= 0]] = (
            -weights[target_idx >= 0]
        )
        column_codes, columns = pd.factorize(
            rhs_entries["column"], use_na_sentinel=False
        )
        rhs = np.zeros((len(states), len(columns)))
        rhs[states.get_indexer(rhs_entries["row"]), column_codes] = rhs_entries["value"]
        solution = np.linalg.solve(coefficients, rhs)
        row_idx, col_idx = np.nonzero(solution > 0)
        return pd.DataFrame(
            {
                "row": states[row_idx],
                "column": columns[col_idx],
                "value": solution[row_idx, col_idx],
            }
        )

    return solve_block
