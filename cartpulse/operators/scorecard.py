"""A scorecard: the evidence each field gives for an outcome, added up per record.

Every field is cut into ranges that double in width every two steps, so small counts stand
alone and large values share a range; NULL is a range of its own.  A range weighs the
logarithm of how much likelier the outcome was in it than overall.  Learning is one
aggregate pass whatever the number of records, and only the counts (fields times ranges)
reach the driver.  Ranges do not depend on the data, so equal records give equal cards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST, MOST = -30, 64  # half powers of two told apart: from 2**-15 to 2**32


@dataclass(frozen=True)
class Scorecard:
    """The log odds overall and, per field, the weight of each range that tells something."""

    start: float
    weights: dict[str, dict[int, float]]

    def likelihood(self) -> Column:
        """Probability of the outcome, between 0 and 1 for every record."""
        total = F.lit(self.start)
        for field, weights in self.weights.items():
            part, weight = _range(field), F.lit(0.0)
            for k, w in sorted(weights.items()):
                weight = F.when(part == k, F.lit(w)).otherwise(weight)
            total = total + weight
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def _range(field: str) -> Column:
    """Number of the range a value lies in: 0 for none, 1 for zero, then by size and sign."""
    x = F.col(field).cast("double")
    step = F.greatest(F.lit(LEAST), F.least(F.lit(MOST), F.floor(F.log2(F.abs(x)) * 2))) - LEAST + 2
    return F.when(x.isNull() | F.isnan(x), 0).when(x == 0, 1).when(x > 0, step).otherwise(-step).cast("int")


def _weight(hits: int, misses: int, overall: float) -> float:
    """Log odds of a range against the overall ones, less what chance alone explains."""
    evidence = math.log((hits + 0.5) / (misses + 0.5)) - overall
    chance = 1 / (hits + 0.5) + 1 / (misses + 0.5)
    return evidence * max(0.0, 1 - 4 * chance / evidence**2) if evidence else 0.0


def learn_scorecard(past: DataFrame, outcome: Column, fields: Sequence[str]) -> Scorecard:
    """Learn from every row of ``past``; ``outcome`` is true where it came about.

    ``fields`` are numeric columns.  Without any row every record gets one half.
    """
    counts = (
        past.select(outcome.alias("hit"), F.posexplode(F.array(*map(_range, fields))).alias("field", "part"))
        .groupBy("field", "part")
        .agg(F.count_if("hit").alias("hits"), F.count_if(~F.col("hit")).alias("misses"))
        .collect()
    )
    hits, misses = (sum(r[n] for r in counts if r.field == 0) for n in ("hits", "misses"))
    start = math.log((hits + 0.5) / (misses + 0.5))
    weights: dict[str, dict[int, float]] = {}
    for r in counts:
        if weight := _weight(r.hits, r.misses, start):
            weights.setdefault(fields[r.field], {})[r.part] = weight
    return Scorecard(start, {f: weights[f] for f in fields if f in weights})
