"""Fuzzy search-to-catalog matching against a plain brute-force scorer."""

import random

import pandas as pd
import pytest
from hypothesis import settings


def lcs_dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, dh in enumerate(b):
            cur.append(prev[j] + 1 if ch == dh else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def test_unmet_demand_is_the_unfound_part(spark, data_root):
    from tillroll.plans import jobs

    d = f"{data_root}/sf0.001"
    gap = jobs.search_gap(spark, d).toPandas()
    unmet = jobs.unmet_demand(spark, d).toPandas()
    assert sorted(unmet["search_term"]) == sorted(gap.loc[~gap["likely_found"], "search_term"])
    assert list(unmet.columns) == ["search_term", "search_count", "best_match", "match_score"]


def _names(rng, count):
    words = ["".join(rng.choice("abcdefghiklmnoprstuy") for _ in range(rng.randint(3, 9))) for _ in range(60)]
    return sorted({" ".join(rng.sample(words, rng.randint(1, 4))) for _ in range(count)}), words
