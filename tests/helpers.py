"""Small purchase tables built by the tests."""

import datetime as dt

from pyspark.sql import functions as F

from basketflow.functions.dates import week_number

PURCHASE_SCHEMA = "t_dat date, customer_id string, article_id string, price double, sales_channel_id int, _file string, _row long"


def purchases(spark, rows):
    """rows: (seq, 'YYYY-MM-DD', customer, article[, price]) -> cleaned purchase frame with week and file order."""
    data = []
    for r in rows:
        seq, day, cust, art = r[:4]
        price = r[4] if len(r) > 4 else 0.01
        data.append((dt.date.fromisoformat(day), str(cust), str(art), price, 1, "f", int(seq)))
    df = spark.createDataFrame(data, PURCHASE_SCHEMA)
    return df.withColumn("week", week_number(F.col("t_dat")))


# The ten-row worked example: seq, date, customer, article.
WORKED = [
    (1, "2020-09-08", 1, 10), (2, "2020-09-10", 2, 10), (3, "2020-09-14", 1, 20), (4, "2020-09-15", 3, 20),
    (5, "2020-09-16", 2, 20), (6, "2020-09-20", 1, 30), (7, "2020-09-21", 2, 20), (8, "2020-09-22", 1, 10),
    (9, "2020-09-22", 3, 20), (10, "2020-09-22", 3, 20),
]


def as_dict(df, key_cols, value_col, digits=6):
    out = {}
    for r in df.collect():
        k = tuple(r[c] for c in key_cols)
        v = r[value_col]
        out[k if len(k) > 1 else k[0]] = round(v, digits) if isinstance(v, float) else v
    return out
