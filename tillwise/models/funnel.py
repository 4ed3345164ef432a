"""The purchase funnel, defined by a lookup table of (step_number, step_name, url_pattern) rows.

Patterns are prefix-matched against normalized URLs. `_` matches one character, `%` matches zero or more,
and all other characters, including backslashes, are literal. A URL is assigned its highest matching step.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.sources.scratch import checkpoint

MAX_INLINE_PATTERNS = 100

# Maximum length of the literal pattern prefix used as the join key for large lookup tables.
JOIN_KEY_CHARACTERS = 24


class Funnel:
    """Maps URLs to funnel steps. Small lookup tables are inlined as one expression; larger ones are joined."""

    def __init__(
        self, lookup: DataFrame, max_inline_patterns: int = MAX_INLINE_PATTERNS
    ):
        self._lookup = lookup
        rows = lookup.take(max_inline_patterns + 1)
        if len(rows) <= max_inline_patterns:
            self._patterns = sorted(
                {(row.step_number, row.url_pattern) for row in rows}, reverse=True
            )
        else:
            self._patterns = None
            rows = (
                lookup.groupBy("step_number")
                .agg(F.min("step_name").alias("step_name"))
                .collect()
            )
        self.steps: list[int] = sorted({row.step_number for row in rows})
        self._names = [
            min(row.step_name for row in rows if row.step_number == step)
            for step in self.steps
        ]

    def name_of(self, step: Column) -> Column:
        """Return the step's name, using the lexicographically smallest if the lookup table has several."""
        return F.map_from_arrays(
            self.step_numbers(), F.lit(self._names).cast("array<string>")
        )[step]

    def step_numbers(self) -> Column:
        """Return the step numbers as an array column in ascending order."""
        return F.lit(self.steps).cast("array<int>")

    def label(self, pageviews: DataFrame) -> DataFrame:
        """Add a `funnel_step` column to the pageviews, null where no pattern matches."""
        if self._patterns is None:
            return pageviews.join(
                checkpoint(self._steps_of_urls(pageviews)), "pageview_url", "left"
            )
        url = F.col("pageview_url")
        matches = [
            F.when(_matches_prefix_pattern(url, pattern), step)
            for step, pattern in self._patterns
        ]
        step = F.coalesce(*matches, F.lit(None).cast("int"))
        # The single-element explode stops predicate pushdown from inlining URL normalization into every branch.
        with_barrier = pageviews.withColumn("pageview_url", F.explode(F.array(url)))
        return with_barrier.withColumn("funnel_step", F.explode(F.array(step)))

    def _steps_of_urls(self, pageviews: DataFrame) -> DataFrame:
        """Map distinct URLs to funnel steps, joining on the literal prefix to limit candidate patterns."""
        patterns = self._lookup.select(
            F.regexp_extract(
                "url_pattern", f"^[^_%]{{0,{JOIN_KEY_CHARACTERS}}}", 0
            ).alias("beginning"),
            F.concat(
                F.replace("url_pattern", F.lit("\\"), F.lit("\\\\")), F.lit("%")
            ).alias("like"),
            "step_number",
        )
        prefix_lengths = F.sequence(
            F.lit(0), F.least(F.length("pageview_url"), F.lit(JOIN_KEY_CHARACTERS))
        )
        return (
            pageviews.select("pageview_url")
            .distinct()
            .withColumn(
                "beginning",
                F.explode(
                    F.transform(prefix_lengths, lambda n: F.left("pageview_url", n))
                ),
            )
            .join(patterns, "beginning")
            .where(F.like("pageview_url", "like"))
            .groupBy("pageview_url")
            .agg(F.max("step_number").alias("funnel_step"))
        )

    def reach(self, max_step_counts: DataFrame, *group_cols: str) -> DataFrame:
        """Count the sessions at or beyond each step, given `sessions` counts per `max_funnel_step`.

        Steps that no session reaches are omitted.
        """
        reached_steps = F.filter(
            self.step_numbers(), lambda step: step <= F.col("max_funnel_step")
        )
        return (
            max_step_counts.withColumn("step_number", F.explode(reached_steps))
            .groupBy(*group_cols, "step_number")
            .agg(F.sum("sessions").alias("sessions_reaching_step"))
        )


def _matches_prefix_pattern(url: Column, pattern: str) -> Column:
    literal_parts = re.split("[_%]", pattern)
    if len(literal_parts) == 1:
        return url.startswith(pattern)
    # Wildcards require a regex match, so rule out most URLs with a cheap substring check first.
    return url.contains(max(literal_parts, key=len)) & url.like(
        pattern.replace("\\", "\\\\") + "%"
    )
