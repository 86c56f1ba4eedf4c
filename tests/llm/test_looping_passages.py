"""Periodic runs against a plain search by period. All texts are made up for the tests."""

import hashlib
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from basketflow.llm import queries, runs


def plain_runs(words, least=2):
    found = {}
    for period in range(1, len(words) // least + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= least * period:
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end, period) for (start, end), period in found.items())


def test_runs_equal_a_plain_search():
    random = np.random.default_rng(1)
    for _ in range(1500):
        words = random.integers(0, random.integers(1, 5), random.integers(0, 40)).tolist()
        if random.random() < 0.3:
            words = (words[:5] * 20)[: len(words)]
        assert [tuple(run) for run in runs.find_runs(np.array([*words, 99])).tolist()] == plain_runs(words)


def texts():
    random = np.random.default_rng(2)
    plain = [" ".join(f"w{n}" for n in random.integers(0, 3000, 500)) for _ in range(20)]
    looping = [" ".join((text.split()[:k] * 90)[: 400 + k]) for k, text in enumerate(plain, 1)]
    long = " ".join(["a b"] * 70_000 + plain)  # more than 300,000 characters
    return [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "           ", *plain, *looping, looping[3], long]


def test_digests_equal_a_plain_search(spark):
    rows = [(k, text, "x") for k, text in enumerate(texts())]
    got = queries.looping_passages(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    for row in got.collect():
        words = (rows[row["doc_id"]][1] or "").encode().split()
        if len(words) > 100_000:
            assert (row["n_runs"], row["start"], row["length"], row["period"]) == (1, 0, 140_000, 2)
            continue
        expected = [(s, e - s, p) for s, e, p in plain_runs(words, 4) if e - s >= 6]
        expected.sort(key=lambda run: (run[0], run[2]))
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        kept = b" ".join(word for k, word in enumerate(words) if k not in dropped)
        best = min(expected, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None,) * 3)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in expected)
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(expected), *best)
        assert row["exponent_milli"] == (best[1] and 1000 * best[1] // best[2])
        assert row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(kept).hexdigest()


def test_an_empty_table_has_no_runs(spark):
    assert spark.createDataFrame([], "text string").select(runs.periodic_runs(F.col("text"))).count() == 0
