"""Declared schemas of the raw exports. Reads never infer types."""

from pyspark.sql import types as T

TRANSACTIONS = T.StructType([
    T.StructField("t_dat", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("article_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("sales_channel_id", T.IntegerType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("FN", T.DoubleType()),
    T.StructField("Active", T.DoubleType()),
    T.StructField("club_member_status", T.StringType()),
    T.StructField("fashion_news_frequency", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("postal_code", T.StringType()),
])

_ARTICLE_FIELDS = [
    ("article_id", T.StringType()), ("product_code", T.IntegerType()), ("prod_name", T.StringType()),
    ("product_type_no", T.IntegerType()), ("product_type_name", T.StringType()),
    ("product_group_name", T.StringType()), ("graphical_appearance_no", T.IntegerType()),
    ("graphical_appearance_name", T.StringType()), ("colour_group_code", T.IntegerType()),
    ("colour_group_name", T.StringType()), ("perceived_colour_value_id", T.IntegerType()),
    ("perceived_colour_value_name", T.StringType()), ("perceived_colour_master_id", T.IntegerType()),
    ("perceived_colour_master_name", T.StringType()), ("department_no", T.IntegerType()),
    ("department_name", T.StringType()), ("index_code", T.StringType()), ("index_name", T.StringType()),
    ("index_group_no", T.IntegerType()), ("index_group_name", T.StringType()),
    ("section_no", T.IntegerType()), ("section_name", T.StringType()),
    ("garment_group_no", T.IntegerType()), ("garment_group_name", T.StringType()),
    ("detail_desc", T.StringType()),
]
ARTICLES = T.StructType([T.StructField(n, t) for n, t in _ARTICLE_FIELDS])

SAMPLE_SUBMISSION = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("prediction", T.StringType()),
])

ARTICLE_VECTORS = T.StructType([
    T.StructField("article_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

CUSTOMER_VECTORS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

BY_NAME = {
    "transactions_train": TRANSACTIONS,
    "customers": CUSTOMERS,
    "articles": ARTICLES,
    "sample_submission": SAMPLE_SUBMISSION,
    "article_vectors": ARTICLE_VECTORS,
    "customer_vectors": CUSTOMER_VECTORS,
}
