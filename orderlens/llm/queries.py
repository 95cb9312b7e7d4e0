"""The operations of this package applied to the stored tables of a dataset folder.

Every function takes (spark, dataset_dir), where dataset_dir holds
documents.parquet, pages.parquet, benchmark.parquet and labels.parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import contamination, negatives, packing, periods, quality, shards, simhash, surrogates, tiers, toxicity, urls
from orderlens.sources import table_path

SHARDS = 16
TOXIC_FROM = 0.3

# Marks surrogates of this corpus. Keep your own key secret: who has it can test guesses.
SURROGATE_KEY = "orderlens"

URL_RULES = (
    urls.UrlRule("org", "/", "allow"),
    urls.UrlRule("example.org", "/es/", "block"),
    urls.UrlRule("example.org", "/en/1", "block"),
    urls.UrlRule("com", "/fr/", "allow"),
    urls.UrlRule("com", "/de/", "block"),
)


def read(spark: SparkSession, dataset_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(dataset_dir, table))


def quality_rules(spark: SparkSession, d: str) -> DataFrame:
    """Text measures of every document, and whether it passes the rules of its language and source."""
    counts = ["word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.judge_quality(read(spark, d, "documents")).select("doc_id", "n_words", *counts, "base_failed", "kept")


def simhash_near_duplicates(spark: SparkSession, d: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    return simhash.near_duplicates(read(spark, d, "documents"))


def benchmark_leaks(spark: SparkSession, d: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it that they contain."""
    return contamination.find_leaks(read(spark, d, "documents"), read(spark, d, "benchmark"))


def mixture_shards(spark: SparkSession, d: str) -> DataFrame:
    """Every document's place in shards that all hold the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, d, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shards.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def url_verdicts(spark: SparkSession, d: str) -> DataFrame:
    """Host and path of every page's URL, and whether the URL lists allow or block it."""
    return urls.filter_urls(read(spark, d, "pages"), URL_RULES)


def private_data_surrogates(spark: SparkSession, d: str) -> DataFrame:
    """Every document with its personal data replaced by made-up values."""
    return surrogates.with_surrogates(read(spark, d, "documents"), SURROGATE_KEY)


def packed_sequences(spark: SparkSession, d: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of at most 2048 tokens."""
    return packing.pack_documents(read(spark, d, "documents"))


def tiered_sequences(spark: SparkSession, d: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048, 1024, 512 or 256 tokens."""
    packed = tiers.pack_tiers(read(spark, d, "documents"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step"
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its most repetitive one, and checksums of all runs and of the text without them."""
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    ranked = F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r.alias("run")))
    best = F.array_max(ranked)["run"]
    found = periods.collapse_repeats(docs).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth row of a table of embeddings."""
    rows = embeddings.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return negatives.mine_hard_negatives(rows, F.col("id") % 50 == 0)


def held_out() -> Column:
    """One document in four, whose label no model here learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def toxicity_grammar(spark: SparkSession, d: str) -> toxicity.Grammar:
    labels = read(spark, d, "labels").where(~held_out()).select("doc_id", "toxic")
    return toxicity.learn_grammar(read(spark, d, "documents").select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, d: str) -> DataFrame:
    """How likely each document is toxic, from a grammar learned on the labelled ones."""
    grammar = toxicity_grammar(spark, d)
    scored = read(spark, d, "documents").select(
        "doc_id", held_out().alias("held_out"), toxicity.toxicity("text", grammar).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
