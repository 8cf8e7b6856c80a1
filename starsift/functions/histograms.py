"""Cumulative histograms with fixed bucket boundaries, as used by monitoring systems."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import expr

from starsift.functions.expressions import double_sql


@dataclass(frozen=True)
class Buckets:
    """Histogram buckets with ascending, inclusive upper bounds and an implicit final ``+Inf`` bucket."""

    edges: tuple[float, ...]

    @property
    def labels(self) -> list[str]:
        return [*(repr(float(edge)) for edge in self.edges), "+Inf"]

    def count(self, value: str) -> Column:
        """Aggregate non-null values into an array of cumulative bucket counts."""
        finite_bucket_counts = ", ".join(
            f"count_if({value} <= {double_sql(edge)})" for edge in self.edges
        )
        return expr(f"array({finite_bucket_counts}, count({value}))")

    def labelled(self, counts: str) -> Column:
        """Convert cumulative bucket counts to an array of ``(le, n_at_most)`` structs."""
        entries = ", ".join(
            f"named_struct('le', '{label}', 'n_at_most', {counts}[{i}])"
            for i, label in enumerate(self.labels)
        )
        return expr(f"array({entries})")

    def quantile(self, counts: str, q: float) -> Column:
        """Estimate a quantile from cumulative counts by linear interpolation within its bucket.

        The first bucket starts at 0, and the ``+Inf`` bucket yields the last finite edge. Ranks are
        compared as integers, so a quantile on a bucket edge returns exactly that edge.
        """
        exact_q = Fraction(str(q))
        rank = f"{counts}[{len(self.edges)}] * {exact_q.numerator}"
        cases = [f"WHEN {rank} = 0 THEN NULL"]
        lower = 0.0
        lower_rank = "0"
        for i, upper in enumerate(self.edges):
            upper_rank = f"{counts}[{i}] * {exact_q.denominator}"
            fraction = f"(({rank} - {lower_rank}) / ({upper_rank} - {lower_rank}))"
            estimate = f"{double_sql(lower)} + {double_sql(upper - lower)} * {fraction}"
            cases.append(f"WHEN {upper_rank} >= {rank} THEN {estimate}")
            lower, lower_rank = upper, upper_rank
        return expr(
            f"CASE {' '.join(cases)} WHEN {rank} > 0 THEN {double_sql(lower)} END"
        )
