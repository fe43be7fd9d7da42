"""The jobs of this package over a folder of tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trinet.llm import (
    bpe, html_text, language, leaks, ngram_join, repeated_text, secret_scan, term_divergence, token_counts, top_k, warc,
    whitening,
)
from trinet.storage import work_dir

TOKEN_LIMIT = 4096
_FINITE = "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once in the corpus."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_text.remove_repeats(documents).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        # A removed run may end inside a character.
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of each document among those that share 80 per cent or more of their 5-word shingles."""
    return ngram_join.near_duplicate_groups(_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, one row for each document and item."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return leaks.find_leaks(documents, _table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under the 32k-piece model, and whether it exceeds a context of 4096."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(documents, _tokenizer("piece_bpe_32k.model")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest quantised inner product."""
    vectors = _table(spark, folder, "embeddings").where(_FINITE).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("v")
    )
    return top_k.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from the labelled documents that are not held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.fit_language_model(documents.where(~F.col("held_out")))
    return language.with_language(documents.select("doc_id", "text", "held_out"), model).drop("text")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files, read them back, and list each record with its payload's digest."""
    archive = work_dir(spark, "warc")
    warc.write_warc(_table(spark, folder, "pages"), archive)
    records = warc.read_warc(spark, archive)

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract(name, r"^<urn:page:(-?\d*)", 1), F.lit("")).cast("long")

    revisit = F.col("warc_type") == "revisit"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.col("content_length")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index("payload_digest", ":", -1)).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.col("warc_type").alias("record_type"),
        page("refers_to").alias("refers_to"),
        "complete",
    )


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with the 50k byte-level vocabulary, decode it, and give digests of both."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return bpe.with_token_ids(documents, _tokenizer("byte_bpe_50k.json")).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page and its length in characters."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.with_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in vocabulary, and the terms that set each source apart."""
    return term_divergence.source_divergence(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in steps of 1/64, whitened along their 16 strongest principal components."""
    vectors = _table(spark, folder, "embeddings").where(_FINITE).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000).alias("vector")
    )
    return whitening.with_whitened(vectors).drop("vector")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: how many of each kind, and where all of them are."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.with_secrets(documents, secret_scan.fit_secret_model(documents))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "other")), 256).alias("base_sha256"),
        listed("secrets").alias("spans"), count("other"),
    )
