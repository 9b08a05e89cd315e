"""From raw documents to packed training sequences, in stages that each write their result.

``run`` applies the stages to the table ``documents`` of a folder. Each stage takes the
documents that the one before kept, stored as Parquet, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_kpi.llm import decontamination, jaccard, language, packing, repeats
from retail_kpi.session import work_folder


def _unused_name(name: str, docs: DataFrame) -> str:
    while name in docs.columns:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised: null texts and those without a letter.

    Languages are learned from the column ``lang``. Where no text is labelled, all texts with a letter stay.
    """
    model = language.fit(docs) if "lang" in docs.columns else None
    if not model or not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    name = _unused_name("found_language", docs)
    found = docs.withColumn(name, language.detect(F.col("text"), model))
    return found.where(F.col(name)["lang"] != language.UNDETERMINED).select(docs.columns)


def _ids_tell_rows_apart(docs: DataFrame) -> bool:
    if not isinstance(docs.schema["doc_id"].dataType, T.IntegralType):
        return False
    n_rows, n_ids = docs.agg(F.count(F.lit(1)), F.countDistinct("doc_id")).first()
    return n_rows == n_ids


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: one with the smallest id, or any if all ids are null.

    Where ids are repeated, null or not whole numbers, rows are told apart by numbers of their own. These follow the order
    of the ids and are stored before the rows are compared.
    """
    row, numbered = "doc_id", docs
    if not _ids_tell_rows_apart(docs):
        row, folder = _unused_name("row", docs), work_folder(spark, "numbered")
        ordered = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
        ordered.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
        numbered = spark.read.parquet(folder)
    groups = jaccard.near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"))
    others = groups.where("component_id < doc_id").select(F.col("doc_id").alias(row))
    return numbered.join(others, row, "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that an earlier document has. Characters cut in half go too.

    Null texts stay null. Rows with equal ids, or none, don't remove each other's passages.
    """
    own = _unused_name("own_repeats", docs)  # the operator's result has the name that a column of the documents may have
    # The old n_chars is of no use. If it came along, Spark would drop it on one side of a join only, and shuffle the texts twice.
    found = repeats.remove_repeats(docs.drop("n_chars").withColumnRenamed("repeats", own))

    @F.arrow_udf("string")
    def decoded(kept: pa.Array) -> pa.Array:
        return pa.array([text.decode("utf-8", "ignore") for text in kept.to_pylist()], pa.string())

    left = F.when(F.col("repeats.n_removed") > 0, decoded(F.col("repeats.kept"))).otherwise(F.col("text"))
    cleaned = found.withColumn("text", left)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*[F.col(own if name == "repeats" else name).alias(name) for name in docs.columns])


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the words of benchmark items from the texts."""
    return decontamination.remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences of 2048 ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark passages", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
