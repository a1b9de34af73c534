"""Exact percentiles by bucketed counting equal a brute-force sort, also for a hot group."""

from __future__ import annotations

import math
import random

from feedlake.operators.reports import exact_percentiles


def _brute(values, pct):
    ordered = sorted(values)
    rank = max(1, math.ceil(pct * len(ordered) / 100))
    return ordered[rank - 1]


def test_exact_percentiles_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    # Made-up latencies: one hot group with many ties and one small, spread-out group.
    for _ in range(3000):
        rows.append(("hot", round(rng.choice([0.2, 0.5, 0.5, 1.0]) + rng.random() * 0.002, 6)))
    for _ in range(37):
        rows.append(("cold", round(rng.uniform(-3.0, 400.0), 6)))
    rows.append(("single", 7.25))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", (1, 50, 95, 99, 100)).collect()}
    for group in ("hot", "cold", "single"):
        values = [v for g, v in rows if g == group]
        for pct in (1, 50, 95, 99, 100):
            assert getattr(got[group], f"p{pct}") == _brute(values, pct), (group, pct)
