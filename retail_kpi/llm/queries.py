"""The text corpus jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpi.llm import (alignment, decontamination, jaccard, language, matrices, packing, quality, repeats,
                            topk, warc)
from retail_kpi.llm.texts import held_out
from retail_kpi.session import work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many of their words are hit, and by which items."""
    docs, found = decontamination.find_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"] + 1)
    return (docs.select("doc_id", found.alias("found"))
            .select("doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier documents in strings of 50 bytes, and a digest of the rest."""
    found = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every 20th embedding."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", topk.quantised(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors, vectors.where("vec_id % 20 = 0"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality, learned from labelled documents that are not held out."""
    docs = _table(spark, folder, "documents")
    network = quality.fit(docs.where(~held_out(F.col("doc_id"))), _table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the token ids of each document lie in packed training sequences, with a checksum of each piece."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document, learned from documents that are not held out."""
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language.detect(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files in the shared work folder, and list what reading them back gives."""
    archives = work_folder(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to, by shingles of 4 words and a similarity of 0.85."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"), words=4, percent=85)


def token_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of a token id matrix, with segment ends and positions."""
    return matrices.packed_matrix(_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common its links are in all documents."""
    aligned = alignment.align(_table(spark, folder, "documents"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return (alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
