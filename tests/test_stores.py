"""Stored tables: dataset layout, id-map reuse, week-partitioned stages and the resumable stream."""

import os
import shutil
import tempfile

import pytest

from basketflow.sources import store


@pytest.fixture()
def folder():
    d = tempfile.mkdtemp(prefix="basketflow-test-")
    yield d
    shutil.rmtree(d, ignore_errors=True)


def test_dataset_roundtrip_creates_nested_folders(spark, folder):
    t = spark.createDataFrame([(1,)], "x int")
    store.save_dataset({"user": t, "item": t, "inter": t}, os.path.join(folder, "a", "b"), "demo")
    loaded = store.load_dataset(spark, os.path.join(folder, "a", "b"), "demo")
    assert set(loaded) == {"user", "item", "inter"}
    with pytest.raises(FileNotFoundError):
        store.load_dataset(spark, folder, "never-saved")


def test_id_maps_are_reused(spark, folder):
    cust = spark.createDataFrame([("b",), ("a",)], "customer_id string")
    arts = spark.createDataFrame([("12",), ("0000000003",)], "article_id string")
    first = {(r.kind, r.raw_id): r.idx for r in store.load_or_build_id_maps(spark, cust, arts, folder).collect()}
    assert first == {("customer", "a"): 1, ("customer", "b"): 2, ("article", "0000000003"): 1, ("article", "0000000012"): 2}
    more = cust.unionByName(spark.createDataFrame([("0",)], "customer_id string"))
    again = {(r.kind, r.raw_id): r.idx for r in store.load_or_build_id_maps(spark, more, arts, folder).collect()}
    assert again == first


def test_stage_weeks_rewrite_and_resume(spark, folder):
    root = os.path.join(folder, "stage")

    def build(w):
        return spark.createDataFrame([(f"c{w}", "a")], "customer_id string, article_id string")

    assert store.write_weeks(spark, build, root, [1, 2]) == [1, 2]
    assert store.write_weeks(spark, build, root, [1, 2, 3]) == [3]
    store.write_week(build(2), root, 2)
    rows = sorted((r.week, r.customer_id) for r in store.read_weeks(spark, root).collect())
    assert rows == [(1, "c1"), (2, "c2"), (3, "c3")]
