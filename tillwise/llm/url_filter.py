"""Filter web pages by URL rules and by trust and distrust scores propagated from those rules over the link graph.

Trust propagates along links from allowed hosts (Gyöngyi et al., "Combating Web Spam with TrustRank", 2004).
Distrust propagates in reverse, from blocked hosts to the hosts that link to them. Both are personalised PageRank
over the host graph, computed with Spark joins and aggregations. The HTML is read once and never shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.session import shuffle_partitions
from tillwise.sources.scratch import cached, checkpoint, release_checkpoints

ALLOW, BLOCK = "allow", "block"

SLICE_KEY = ["kind", "host", "slice"]

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Captures the host of each external link. Comments and scripts match without capturing a host, so they are skipped.
LINKED_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+))"""
)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    max_distrust: float = 0.3,
    damping: float = 0.85,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, trust, distrust) for every row of (page_id, url, html).

    `rules` has columns (host, path, verdict). A rule matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest rule takes precedence; ties go to the longer host, then to `block`. A page with no
    matching rule is blocked if its host's distrust exceeds both `max_distrust` and its trust.

    A host's trust and distrust seeds are the fractions of its pages that the rules allow and block. A host that is
    linked to but not crawled is evaluated on its root path.

    A URL that is null or lacks `://` has an empty host and path, is excluded from the graph, and is allowed.
    Null HTML has no links. Every input row is returned, including duplicates and null ids; other columns are
    ignored. A rule without a host or a valid verdict is ignored, and one without a path matches every path.
    """
    parsed_cols = {
        "host": _ascii_lower(_extract_url_part(1)),
        "path": _extract_url_part(2),
        "links": _extract_linked_hosts(),
    }
    parsed = checkpoint(
        pages.select("page_id", *[col.alias(name) for name, col in parsed_cols.items()])
    )
    links = parsed.select(
        F.col("host").alias("source"), F.explode("links").alias("target")
    )
    external_links = links.where(
        (F.col("source") != F.col("target")) & (F.col("source") != "")
    )
    edges = checkpoint(
        external_links.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )

    linked_hosts = edges.select(F.col("target").alias("host")).distinct()
    uncrawled_hosts = linked_hosts.join(
        parsed.select("host").distinct(), "host", "anti"
    )
    urls = parsed.select("page_id", "host", "path", F.lit(True).alias("crawled"))
    urls = urls.unionByName(
        uncrawled_hosts.withColumn("path", F.lit("/")), allowMissingColumns=True
    )
    rule_results = checkpoint(_apply_rules(urls, rules))
    release_checkpoints(parsed)

    def verdict_fraction(verdict: str) -> Column:
        return F.count_if(F.col("verdict") == verdict) / F.count("*")

    seeds = rule_results.groupBy("host").agg(
        verdict_fraction(ALLOW).alias("trust"),
        verdict_fraction(BLOCK).alias("distrust"),
    )
    scored = rule_results.where("crawled").join(
        propagate_trust(edges, seeds, damping, tolerance), "host", "left"
    )
    graph_verdict = F.when(
        F.col("distrust") > F.greatest("trust", F.lit(max_distrust)), BLOCK
    ).otherwise(ALLOW)
    return scored.fillna(0.0, ["trust", "distrust"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", graph_verdict).alias("verdict"),
        "trust",
        "distrust",
    )


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    slice_edges: int = 100_000,
) -> DataFrame:
    """Return (host, trust, distrust) for each host reachable from a seed over (source, target, weight) edges.

    `seeds` has the same columns as the result. Scores solve `score = seed + damping * inflow`, where each host
    distributes its score in proportion to edge weights. This is personalised PageRank up to a constant factor,
    scaled so that thresholds are independent of graph size. Iteration stops when no host's score increases by
    more than `tolerance` (a relative tolerance for scores above 1).

    Edges are partitioned once, with high-degree hosts salted into slices of about `slice_edges` edges. Each
    iteration shuffles only the scores.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "The damping must lie in [0, 1) and the tolerance be positive."
        )
    bidirectional_expr = "stack(2, 'trust', source, target, 'distrust', target, source) as (kind, host, to)"
    transitions = edges.selectExpr(bidirectional_expr, "weight")
    n_slices = F.ceil(F.count("*") / slice_edges).alias("slices")
    host_totals = checkpoint(
        transitions.groupBy("kind", "host").agg(
            F.sum("weight").alias("total"), n_slices
        )
    )
    salted = transitions.join(host_totals, ["kind", "host"]).withColumn(
        "slice", F.pmod(F.xxhash64("to"), "slices")
    )
    transitions = checkpoint(
        salted.select(
            *SLICE_KEY,
            "to",
            (damping * F.col("weight") / F.col("total")).alias("share"),
        )
    )

    score, delta = F.col("score"), F.col("growth")
    seed_scores = seeds.unpivot("host", ["trust", "distrust"], "kind", "growth").where(
        delta > 0
    )
    scores = _update_scores(host_totals.drop("total"), seed_scores)
    with cached(
        transitions.repartition(
            shuffle_partitions(transitions.sparkSession), *SLICE_KEY
        ).sortWithinPartitions(SLICE_KEY)
    ) as partitioned:
        while not scores.where(
            delta > tolerance * F.greatest(score, F.lit(1.0))
        ).isEmpty():
            active_hosts = scores.where(delta > 0).withColumn(
                "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
            )
            inflow = active_hosts.join(partitioned, SLICE_KEY).selectExpr(
                "kind", "to as host", "growth * share as growth"
            )
            previous_scores, scores = scores, _update_scores(
                scores.drop("growth"), inflow
            )
            release_checkpoints(previous_scores)
    pivoted = (
        scores.where(score > 0).groupBy("host").pivot("kind", ["trust", "distrust"])
    )
    host_scores = checkpoint(pivoted.sum("score").fillna(0.0))
    release_checkpoints(host_totals, transitions, scores)
    return host_scores


def _update_scores(scores: DataFrame, inflow: DataFrame) -> DataFrame:
    """Add the inflow's `growth` to the scores and return checkpointed (kind, host, score, growth, slices) rows."""
    combined = scores.unionByName(
        inflow.withColumn("score", F.col("growth")), allowMissingColumns=True
    )
    sums = [F.sum(name).alias(name) for name in ("score", "growth")]
    return checkpoint(
        combined.groupBy("kind", "host").agg(*sums, F.max("slices").alias("slices"))
    )


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching `rule` and its `verdict` to each URL. Rules are looked up once per host, by domain suffix."""
    rules = rules.where(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(*[F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)])
    )
    rule_name = F.concat("domain", "prefix")
    precedence_key = F.struct(
        F.length(rule_name),
        F.length("domain"),
        "verdict",
        "prefix",
        rule_name.alias("rule"),
    )
    hosts = urls.select("host").distinct().withColumn("domain", F.explode(domains))
    host_rules = (
        hosts.join(rules, "domain")
        .groupBy("host")
        .agg(F.collect_set(precedence_key).alias("rules"))
    )
    best_match = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["prefix"]))
    )
    rule_results = urls.join(checkpoint(host_rules), "host", "left").withColumn(
        "best", best_match
    )
    return rule_results.select(*urls.columns, "best.rule", "best.verdict")


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH_PATTERN, group)


def _extract_linked_hosts() -> Column:
    hosts = F.array_remove(
        F.regexp_extract_all("html", F.lit(LINKED_HOST_PATTERN), 1), ""
    )
    return F.array_distinct(F.transform(hosts, _ascii_lower))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)
