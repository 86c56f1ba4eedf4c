"""Corpus jobs over a folder of tables: ``documents``, ``labels``, ``pages``, ``embeddings`` and ``conversations``.

Each job applies one operator to its whole table and returns one digest row per
document, page, vector or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import (
    divergence, jaccard, language, link_trust, packing, quality, runs, secret_scan, segmentation, token_store, vector_dedup, warc,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
BYTE_BPE_END = 0
WORD_BPE_END = 2
BATCH_TEXTS = 500
#: (verdict, host, beginning of the path); the host's subdomains are meant too.
URL_RULES = [
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ids of all documents to shards and reads every document back by its key."""
    docs = _table(spark, folder, "documents")
    store = token_store.write_store(docs, tokenizer_file(BYTE_BPE), BYTE_BPE_END, control_ids=True)
    keys = docs.groupBy("doc_id").count().select("doc_id", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("copy"))
    read = token_store.read_documents(store, keys)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _spans_text(spans: Column) -> Column:
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(parts, ",")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Finds passwords, keys and random-looking strings in all documents."""
    docs = _table(spark, folder, "documents")
    ratios = secret_scan.fit(secret_scan.labelled_strings(docs))
    found = docs.select("doc_id", secret_scan.scan(F.col("text"), ratios).alias("_spans"))
    spans = F.col("_spans")
    base = F.filter(spans, lambda s: s["kind"] != secret_scan.RANDOM_KIND)

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in secret_scan.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_spans_text(base), 256).alias("base_sha256"), _spans_text(spans).alias("spans"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts every document's language; a quarter of the documents, by a checksum of their ids, is held out of training."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.fit(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), model).alias("_found"))
    return found.select("doc_id", "held_out", "_found.lang_pred", "_found.score")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives, equal bodies once, and reads the archives back."""
    pages = _table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    read = warc.read_pages(warc.write_pages(pages))
    ids = {name: F.col(name).cast(kind) for name in ("page_id", "refers_to")}
    return read.select(ids["page_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type", ids["refers_to"].alias("refers_to"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links near-duplicate embeddings and keeps one vector of each linked group."""
    found = vector_dedup.link_vectors(_table(spark, folder, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Links documents that share most of their five-word shingles."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"))


def piece_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Segments all documents into pieces, with the next best segmentations, and decodes them again."""
    # Texts and their segmentations fill memory outside the heap: only a few hundred are in a batch.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)
    model = tokenizer_file(PIECES)
    encoded = _table(spark, folder, "documents").select("doc_id", "text", segmentation.encode(F.col("text"), model).alias("_s"))
    same = segmentation.decode(F.col("_s.ids"), model) == F.coalesce("text", F.lit(""))
    return encoded.select(
        "doc_id", "_s.n_pieces", "_s.score", F.crc32("_s.ids").alias("ids_crc32"),
        F.transform("_s.alternatives", lambda a: a["score"]).alias("next_scores"), same.alias("round_trip"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into training sequences."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file(WORD_BPE), WORD_BPE_END, control_ids=True)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures all documents and tells which of them are worth training on."""
    docs = _table(spark, folder, "documents")
    weights = quality.fit_weights(docs, _table(spark, folder, "labels"))
    measured = docs.select("doc_id", quality.measure(F.col("text"), weights).alias("_m"))
    m = F.col("_m")
    return measured.select(
        "doc_id", "_m.n_words", "_m.word_chars", "_m.n_symbols", "_m.n_dup_lines", "_m.n_repeat_words",
        quality.base_failed(m).alias("base_failed"), quality.kept(m).alias("kept"), "_m.score",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allows or blocks every page by URL rules and, where none fits, by the links between hosts."""
    return link_trust.judge(_table(spark, folder, "pages"), link_trust.rule_table(spark, URL_RULES))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compares the word use of all sources of each language, and names the terms that a source overuses."""
    return divergence.audit(_table(spark, folder, "documents"))


def looping_passages(docs: DataFrame) -> DataFrame:
    """Finds the passages of each document that loop with a fixed period, and digests them and the text without the loops."""
    found = docs.select("doc_id", runs.periodic_runs(F.col("text")).alias("_r")).select("doc_id", "_r.*")

    def less_periodic(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]  # the sign of the difference of length / period
        return F.when(more != 0, F.signum(more)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"])).cast("int")

    best = F.get(F.array_sort("runs", less_periodic), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
