"""The stored forms of the purchase log hold the same purchases, and cost few shuffled bytes."""

import glob
import time

import pytest
from pyspark.sql import functions as F

from basketflow.operators import features, rules
from basketflow.functions.dates import parse_iso_date
from basketflow.functions.ids import id_of_key, short_key
from basketflow.plans import jobs
from basketflow.plans.context import Dataset
from basketflow.session import StoredTable

LOG = "t_dat string, customer_id string, article_id string, price double, sales_channel_id int"


@pytest.fixture
def folder(spark, tmp_path):
    # Made-up purchases, not in the order of their dates; customer "z" is in no table but the log, "new" never bought.
    rows = [(f"2020-09-{1 + 7 * i % 15:02d}", "abz"[i % 3], str(10 + i % 4), 0.01, 1) for i in range(30)]
    spark.createDataFrame(rows, LOG).coalesce(1).write.parquet(f"{tmp_path}/transactions_train.parquet")
    customers = spark.createDataFrame([("a", 20), ("b", 50), ("new", 30)], "customer_id string, age int")
    customers.write.parquet(f"{tmp_path}/customers.parquet")
    customers.select("customer_id", F.lit("").alias("prediction")).write.parquet(f"{tmp_path}/sample_submission.parquet")
    return str(tmp_path)


def test_a_kept_log_is_stored_in_its_own_order(spark, folder):
    assert [r["_row"] for r in Dataset(spark, folder, keep=True).purchases.select("_row").collect()] == list(range(30))


def test_numbered_customers_get_their_ids_back(spark, folder):
    plain, numbered = Dataset(spark, folder), Dataset(spark, folder, numbered=["t_dat", "article_id"])
    assert dict(numbered.purchases.dtypes)["customer_id"] == "bigint"
    for table in ("purchases", "history", "customers", "targets", "age_groups", "label_pairs"):
        found = numbered.named(getattr(numbered, table))
        assert sorted(found.collect()) == sorted(getattr(plain, table).select(*found.columns).collect())


def test_rules_shuffle_numbers_instead_of_ids(spark, folder):
    plain, numbered = Dataset(spark, folder), Dataset(spark, folder, numbered=["t_dat", "article_id"])
    for rule in (rules.order_history, rules.order_history_decay, rules.item_pair):
        found = rule(numbered.history)
        assert dict(found.dtypes)["customer_id"] == "bigint"
        assert sorted(numbered.named(found).collect()) == sorted(rule(plain.history).collect())


def test_jobs_read_the_log_once_and_go_on_from_a_stored_table(spark, folder):
    spark.createDataFrame([(f"00000000{k}", k // 2) for k in range(10, 14)], "article_id string, product_code int").write.parquet(f"{folder}/articles.parquet")
    for job in (jobs.drop_negative_groups, jobs.impute_below_min):
        found = job(spark, folder)
        assert found.count() > 0
        assert not any("transactions_train" in file for file in found.inputFiles())


def test_spend_features_shuffle_numbers_instead_of_ids(spark, folder):
    found = jobs.spend_features(spark, folder)
    d = Dataset(spark, folder)
    pairs = features.attach_labels(rules.order_history(d.history), d.label_rows)
    assert sorted(found.collect()) == sorted(features.spend_features(pairs, d.history, features.item_snapshot(d.purchases), 1).collect())
    assert any("/table-" in file for file in found.inputFiles())


def test_only_real_dates_in_iso_form_are_read(spark):
    texts = ["2020-09-12", " 2020-09-12\t", "2020-02-30", "2020-9-12", "2020-09-12T10:00", "2020/09/12", "", None]
    found = spark.createDataFrame([(text,) for text in texts], "text string").select(parse_iso_date(F.col("text")).cast("string")).collect()
    assert [row[0] for row in found] == ["2020-09-12"] * 2 + [None] * 6


def test_keys_are_short_and_give_every_id_back(spark):
    ids = ["0f" * 32, "0F" * 32, "abc", "ab", "x1", "é", "", "\x01ab", None]
    found = spark.createDataFrame([(i,) for i in ids], "id string").select("id", short_key("id").alias("key")).select("*", id_of_key("key").alias("back"), F.length("key").alias("size"))
    rows = found.collect()
    assert [row["back"] for row in rows] == ids and len({row["key"] and bytes(row["key"]) for row in rows}) == len(ids)
    assert rows[0]["size"] == 33


def test_stored_tables_leave_no_shuffle_files(spark):
    def files():
        return {file for file in glob.glob(f"{spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()[0]}/*/shuffle_*")}

    before = files()
    stored = StoredTable(spark.range(1000).repartition(4, "id"))
    deadline = time.time() + 20
    while files() - before and time.time() < deadline:  # they are removed in the background
        time.sleep(0.1)
    assert not files() - before and stored.table.count() == 1000
    stored.remove()
    with pytest.raises(Exception, match="FILE_NOT_EXIST|PATH_NOT_FOUND|does not exist"):
        stored.table.count()
