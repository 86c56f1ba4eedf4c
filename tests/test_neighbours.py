"""Neighbours summed block by block equal those of all pairs of positions."""

import random
from collections import Counter

import pytest

from basketflow.operators import rules
from basketflow.operators.neighbours import strongest_neighbours
from tests.helpers import purchases


@pytest.mark.parametrize("part_pairs", [40, 1_000_000])
def test_neighbours_equal_all_pairs(spark, part_pairs):
    draw = random.Random(3)
    bought = [(c, draw.choice(range(12))) for c in range(15) for _ in range(draw.choice([1, 3, 9]))]
    rows = purchases(spark, [(i, "2020-09-01", c, 10 + a) for i, (c, a) in enumerate(bought)])
    shared = Counter((a, b) for c, a in set(bought) for d, b in set(bought) if c == d and a != b)
    for least in (1, 6):
        expected = set()
        for item in {a for a, _ in shared}:
            near = sorted((-n, b) for (a, b), n in shared.items() if a == item)
            expected |= {(str(10 + item), str(10 + b), float(-n), r + 1) for r, (n, b) in enumerate(near[:3]) if len(near) >= least}
        found = strongest_neighbours(rows, None, None, 3, least, block_pairs=50, part_pairs=part_pairs)
        assert {tuple(r) for r in found.collect()} == expected


def test_pairs_are_not_shuffled(spark):
    rows = purchases(spark, [(i, "2020-09-01", i % 3, i % 7) for i in range(40)])
    for found in (rules.item_pair(rows), rules.item_similarity(rows)):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "FlatMapGroupsInArrow" in plan and "_salt" not in plan
