"""The operators over a folder of stored tables (``<data_dir>/<table>.parquet``)."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replisync.llm.codes import encode, train_codebooks
from replisync.llm.decontaminate import find_benchmark
from replisync.llm.html import extract_articles
from replisync.llm.lines import dedup_lines
from replisync.llm.minhash import near_duplicates
from replisync.llm.mixing import mix_sources
from replisync.llm.secrets import FORMS, find_secrets
from replisync.llm.sharding import shard_documents
from replisync.llm.suffixes import repeated_passages
from replisync.llm.toxicity import Network, fit, score_toxicity
from replisync.llm.urls import judge_urls as judge
from replisync.llm.vectors import near_vectors
from replisync.session import read_table

SHARDS = 24
#: What is known of hosts: a rule holds for subdomains too, and the longest that fits decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that each source's share becomes its present share to the power 1/2, in random order."""
    return mix_sources(read_table(spark, data_dir, "documents"), temperature=2.0)


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_documents(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat three or more lines of an earlier place."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the credentials found: counts by known form, a digest of those, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = [kind for kind, *_ in FORMS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in kinds], F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its words inside passages of the benchmark and the items they come from."""
    found = find_benchmark(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the group of documents that share 85% of their shingles, and whether it stays."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"), 85)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector, its links at cosine 0.9 or more, its group, and whether it stays."""
    found = near_vectors(read_table(spark, data_dir, "embeddings"), 0.9)
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it earlier documents hold in passages of 50 bytes or more, and a digest of the rest."""
    found = repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("remaining")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("remaining", 256).alias("kept_sha256"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, its main text and how many characters that has."""
    found = extract_articles(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def in_fold(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept back from training: a fifth of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_network(spark: SparkSession, data_dir: str) -> Network:
    """A network trained on the labelled documents outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label")).where("label is not null").where(~in_fold())
    return fit(read_table(spark, data_dir, "documents"), labels)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how likely it is toxic, and whether its label was kept from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_network(spark, data_dir))
    return scored.select("doc_id", in_fold().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, its host and path, the rule that fits, and whether the page is allowed or blocked."""
    found = judge(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "score")


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable vector, its code, how far that is off, the same summed over its label, and a digest of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    books = train_codebooks(vectors)
    coded = encode(vectors, books).where("code is not null").select("vec_id", "label", "code", "error")
    numbers = [str(v) for entries in books.entries for v in entries.ravel().tolist()] if books else []
    most = F.lit((1 << 63) - 1).cast("decimal(38,0)")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.least(F.sum(F.col("error").cast("decimal(28,0)")), most).cast("long").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(",".join(numbers).encode()).hexdigest()).alias("codebooks_sha256"), "label")
