"""The divergence audit against plain SQL. All texts are made up for the tests."""

import duckdb
import numpy as np
import pytest

from basketflow.llm import divergence, reference_sql

SCHEMA = "doc_id long, text string, lang string, source string, n long, term string, value double"


def documents():
    random = np.random.default_rng(3)
    rows = []
    for k in range(900):
        lang, source = random.choice(["en", "de"]), f"s{random.integers(7) * random.integers(2)}"
        words = random.zipf(1.4, 30) % 60 + (len(source) + int(source[1:])) % 3
        rows.append((k, " ".join(f"Wört{chr(97 + n // 26)}{chr(97 + n % 26)}-{n}" for n in words), str(lang), source))
    rows += [(901, None, "en", "no text"), (902, "few words", "xx", "a"), (903, "other words", "xx", "b"), (904, "", None, None), (904, "", None, None)]
    return [(*row, 1, "clash", 0.5) for row in rows]


@pytest.mark.parametrize("block_rows, waiting", [(1_000_000, 300_000), (40, 50)])
def test_audit_equals_sql(spark, monkeypatch, block_rows, waiting):
    monkeypatch.setattr(divergence, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(divergence, "WAITING_TERMS", waiting)
    docs = spark.createDataFrame(documents(), SCHEMA)
    with duckdb.connect() as plain:
        plain.register("documents", docs.toPandas())
        expected = plain.execute(reference_sql.SOURCE_DIVERGENCE).fetchall()
    got = divergence.audit(docs).select("lang", "source", "part", "item", "value", "rank").collect()
    assert sorted(map(tuple, got)) == sorted(expected) and {row["part"] for row in got} == {"pair", "term"}


def test_shares_are_exact_for_very_large_counts(spark):
    n, total, n_terms = 7 * 10**15 + 3, 9 * 10**16 + 1, 12_345
    row = spark.range(1).selectExpr(f"{n} AS n", f"{total} AS t", f"{n_terms}L AS v")
    got = row.select(divergence.share(row["n"], row["t"], row["v"])).first()[0]
    assert got == 1 + 10**9 * (n + 5) // (total + 5 * n_terms)


def test_an_empty_table_has_no_sources(spark):
    assert divergence.audit(spark.createDataFrame([], SCHEMA)).count() == 0
