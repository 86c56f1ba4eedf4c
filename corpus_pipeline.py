"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as a table of the
columns doc_id, text, lang, source and n_chars (and any others), and decides on
all of them. Every stage but the last returns documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import jaccard, language, packing, quality, secret_scan
from basketflow.llm.queries import WORD_BPE, WORD_BPE_END, tokenizer_file
from basketflow.llm.storage import small_or_shuffled, stored

#: A text that lost to another language or looks like no known one scores less and is left out.
MIN_LANGUAGE_SCORE = 0.5
#: So many texts are in an Arrow batch. The stages set this for their session.
BATCH_TEXTS = 500


def _small_batches(spark: SparkSession) -> None:
    """Hands whole texts to Python a few hundred at a time: batches of many long texts fill memory outside the heap."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)


def _new_name(name: str, docs: DataFrame) -> str:
    """A column name like ``name`` that the documents do not use, in whatever case."""
    used = {column.lower() for column in docs.columns}
    while name in used:
        name += "_"
    return name


def _where(docs: DataFrame, verdict: Column, condition) -> DataFrame:
    """The documents whose verdict meets the condition, without the verdict's column."""
    name = _new_name("_verdict", docs)
    return docs.withColumn(name, verdict).filter(condition(F.col(name))).drop(name)


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are short, repeat themselves or read unlike trusted text."""
    _small_batches(spark)
    weights = quality.fit_weights(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _where(docs, quality.measure(F.col("text"), weights), quality.kept)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a language that the classifier knows."""
    _small_batches(spark)
    found = language.predict(F.col("text"), language.fit(docs))
    return _where(docs, found, lambda v: (v["lang_pred"] != language.UNDETERMINED) & (v["score"] >= MIN_LANGUAGE_SCORE))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group of near-duplicates.

    Rows are told apart by a number, so repeated rows count as copies, and different
    texts with one id or none do not. A null id comes after all others.
    """
    _small_batches(spark)
    row = _new_name("_row", docs)
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    found = jaccard.near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text")).select("component_id", F.col("doc_id").alias(row))
    sizes = found.groupBy("component_id").agg(F.count("*").alias("size")).filter("size > 1")
    grouped = stored(found.join(sizes, "component_id").join(numbered.select(row, "doc_id"), row), "groups")
    first = grouped.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias("first"))
    copies = stored(grouped.join(first, "component_id").filter(F.col(row) != F.col("first")).select(row), "copies")
    return numbered.join(small_or_shuffled(copies), row, "left_anti").drop(row)


def no_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets by a placeholder; the documents stay."""
    _small_batches(spark)
    ratios = secret_scan.fit(secret_scan.labelled_strings(docs))
    clean = docs.withColumn("text", secret_scan.redact(F.col("text"), ratios))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' token ids into training sequences."""
    _small_batches(spark)
    return packing.pack(docs, tokenizer_file(WORD_BPE), WORD_BPE_END)


STAGES = [
    ("quality rules", good_text),
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each),
    ("secret scans", no_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents``. Each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
