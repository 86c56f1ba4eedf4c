"""Boosted trees: gradients and metrics against plain loops, equal fits in one task and over the table, and planted signal."""

import numpy as np
import pytest

from basketflow.operators import  target_codes

SCHEMA = "week int, customer_id string, article_id string, label int, x double, noise double, is_valid boolean"


@pytest.fixture(scope="module")
def table(spark):
    """Made-up candidates: the label follows x, which is missing in a tenth of the rows."""
    random = np.random.default_rng(0)
    rows = []
    for week in (1, 2, 3):
        for customer in range(60):
            for article in range(int(random.integers(1, 14))):
                x = float(random.random())
                label = int(x + random.normal(0, 0.1) > 0.8)
                rows.append((week, f"c{customer}", f"a{article}", label, x if random.random() < 0.9 else None, float(random.random()), week == 1))
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def groups():
    random = np.random.default_rng(1)
    sizes = random.integers(1, 30, 40)
    label = (random.random(sizes.sum()) < 0.15).astype(np.uint8)
    return random.normal(size=sizes.sum()).round(1), label, np.cumsum(sizes) - sizes


def test_codes_know_only_earlier_training_labels(spark):
    random = np.random.default_rng(4)
    rows = [(k, str(random.integers(3)) if k % 9 else None, int(random.integers(2)), k % 4 == 0) for k in range(400)]
    schema = "id int, kind string, label int, is_valid boolean"

    def codes(changed):
        frame = spark.createDataFrame([(k, kind, 1 - label if k in changed else label, valid) for k, kind, label, valid in rows], schema)
        coded, final = target_codes.encode(frame, ["kind"], ["id"])
        return {row["id"]: row["kind"] for row in coded.collect()}, {row["category"]: row["code"] for row in final.collect()}

    before, final = codes(())
    assert len(before) == 400 and set(final) == {"0", "1", "2", None}
    assert codes({k for k, *_, valid in rows if valid}) == (before, final)  # no label of the validation rows
    own, other = (next(k for k, kind, label, valid in rows if (kind, label, valid) == wanted) for wanted in (("0", 0, False), ("1", 1, False)))
    assert codes({own, other})[0][own] == before[own]  # its own label, with the overall mean as it was
    for k, kind, label, valid in rows:
        if valid:
            assert before[k] == final[kind]
