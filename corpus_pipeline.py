"""From raw documents to training tokens in five stages.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, base_dir)``
and returns what it keeps; all but the last return the columns of
``documents``.  :func:`run` applies them to the documents of a data folder and
writes each result to the shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm import bpe, decontamination, jobs, language, near_copies, personal_data
from cohortlens.llm.common import free_name, serve_package, sha256_text, stored
from cohortlens.plans.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without any language (no text or no letters); fill in a missing ``lang``.

    Languages are learned from the documents that have a ``lang``.  If none
    has, all texts with letters stay, and stay without ``lang``.
    """
    serve_package(spark)
    model = language.learn_languages(docs)
    predicted = free_name(docs, "predicted")
    found = docs.withColumn(predicted, language.language_column(F.col("text"), model, spark)["lang"])
    known = F.nullif(F.col(predicted), F.lit(language.UNDETERMINED))
    columns = [F.coalesce("lang", known).alias("lang") if c == "lang" else F.col(c) for c in docs.columns]
    return found.where(known.isNotNull() | F.col("text").rlike(r"\p{L}")).select(*columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest identifier of each group of near copies.

    Near copies share 80 % of their five-word shingles.  Different texts with
    the same identifier are judged each by itself; of rows that repeat both,
    one stays.  Documents without an identifier stay.
    """
    serve_package(spark)
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    known = keyed.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), "doc_id", "text")
    groups = near_copies.near_copies(known.select(F.col("key").alias("doc_id"), "text"), words=5, percent=80)
    rows = groups.groupBy(F.col("doc_id").alias("key")).agg(
        F.first("component_id").alias("component"), F.count("*").alias("n_rows"))
    in_component = Window.partitionBy("component")
    crowded = stored(rows.withColumn("n_keys", F.count("*").over(in_component)).where("n_keys > 1 OR n_rows > 1")
                     .select("key", "component"), "copies")
    first = (known.select("key", "doc_id").join(crowded, "key").groupBy("component")
             .agg(F.min(F.struct("doc_id", "key")).alias("first")).select("first.key"))
    gone = crowded.join(first, "key", "left_anti").select(F.col("key").alias(key))
    # Only texts that may be copies move between tasks; most stay where they are read.
    may_be_copy = F.col(key).isNotNull() & near_copies.in_buckets(key, near_copies.buckets_of(crowded, "key"))
    one_each = keyed.where(may_be_copy).join(gone, key, "left_anti").dropDuplicates([key])
    return keyed.where(~may_be_copy).unionByName(one_each).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    serve_package(spark)
    leaks = decontamination.leaks_column(F.col("text"), read_table(spark, base_dir, "benchmark"))
    return docs.where(F.size(leaks) == 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters again."""
    serve_package(spark)
    masked = docs.withColumn("text", personal_data.masked_column(F.col("text"), personal_data.train(), spark))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids per document, with the digest of the text that they decode to."""
    serve_package(spark)
    words = jobs.vocabulary()
    decoded = bpe.decode_documents(bpe.encode_documents(docs, words), words)
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                          sha256_text(F.col("decoded")).alias("text_sha256"))


STAGES = [("language", identify_language), ("near copies", drop_near_copies),
          ("benchmark leaks", drop_benchmark_leaks), ("personal data", mask_personal_data), ("tokens", tokenize)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
