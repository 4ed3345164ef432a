"""Brute-force reference implementations of the graph algorithms and model metrics, in plain Python."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence

import pandas as pd

Edges = Iterable[tuple[Hashable, Hashable]]


def hop_counts(edges: Edges, origin: Hashable) -> dict:
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    hops, queue = {origin: 0}, [origin]
    for node in queue:
        for target in adjacency[node]:
            if target not in hops:
                hops[target] = hops[node] + 1
                queue.append(target)
    return hops


def components(edges: Edges) -> set[frozenset]:
    component_by_node: dict = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def absorption_probabilities(
    transition_counts: Mapping[tuple, int], target: Hashable, sinks: Sequence = ()
) -> dict:
    """Compute each state's probability of eventually reaching the target, using state elimination."""
    transitions: dict = defaultdict(dict)
    for (state, next_state), count in transition_counts.items():
        if state != target and state not in sinks:
            transitions[state][next_state] = count
    for state, outgoing in transitions.items():
        outgoing.pop(state, None)
        total = sum(outgoing.values())
        outgoing.update(
            {next_state: weight / total for next_state, weight in outgoing.items()}
        )
        for other_outgoing in transitions.values():
            if weight := other_outgoing.pop(state, None):
                for next_state, probability in outgoing.items():
                    other_outgoing[next_state] = (
                        other_outgoing.get(next_state, 0) + weight * probability
                    )
    return {state: outgoing.get(target, 0.0) for state, outgoing in transitions.items()}


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )
