"""The corpus operators applied to the tables of a data folder.

Each job takes ``(spark, base_dir)`` and returns a lazy DataFrame over the
whole table it works on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (bpe, decontamination, language, main_text, near_copies, personal_data, quality,
                            repeats, repetitions, shards, similar_vectors, token_alignment,
                            training_order)
from cohortlens.llm.common import serve_package, sha256_text
from cohortlens.plans import tables
from cohortlens.session import run_dir

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
#: Two tokenizers whose tokens are compared: ranks of a byte-level BPE, and a sentencepiece model.
ALIGNED_FILES = ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table of the data folder.  Python functions built after this call find the package on every executor."""
    serve_package(spark)
    return tables.read_table(spark, base_dir, name)


def vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """The byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return bpe.Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def encode_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode the ids again and return digests of both."""
    words = vocabulary()
    encoded = bpe.encode_documents(read_table(spark, base_dir, "documents"), words)
    return bpe.decode_documents(encoded, words).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        sha256_text(F.array_join("ids", ",")).alias("ids_sha256"),
        sha256_text(F.col("decoded")).alias("decoded_sha256"))


def shard_by_size(spark: SparkSession, base_dir: str, shard_count: int = 40) -> DataFrame:
    """Put every document into one of ``shard_count`` shards with near equal bytes."""
    placed = shards.shard_documents(read_table(spark, base_dir, "documents"), shard_count, run_dir(spark, "shard-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def predict_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language from a model that never saw a third of the documents."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language.language_column(F.col("text"), model, spark).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans"))


def extract_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract the article of every page."""
    pages = read_table(spark, base_dir, "pages")
    text = main_text.main_text_column(F.col("html"), main_text.train(), spark)
    return (pages.select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find personal data in every document: counts per pattern kind and all spans."""
    docs = read_table(spark, base_dir, "documents")
    spans = personal_data.spans_column(F.col("text"), personal_data.train(), spark)
    found = docs.select("doc_id", spans.alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    by_pattern = of(*personal_data.PATTERN_KINDS)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.PATTERN_KINDS]
    return found.select("doc_id", *counts, sha256_text(listed(by_pattern)).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def write_training_order(spark: SparkSession, base_dir: str, key: int = 1) -> DataFrame:
    """Write all documents as token shards in a keyed random order; return where each went."""
    return training_order.write_shards(read_table(spark, base_dir, "documents"), vocabulary(),
                                       run_dir(spark, "token-shards"), key)


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """List the benchmark items that each document contains, with their matching words."""
    leaks = decontamination.leaks_column(F.col("text"), read_table(spark, base_dir, "benchmark"))
    return (read_table(spark, base_dir, "documents").select("doc_id", F.explode(leaks).alias("leak"))
            .select("doc_id", "leak.item_id", "leak.n_words"))


def group_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return near_copies.near_copies(read_table(spark, base_dir, "documents"), words=4, percent=85)


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document by fixed limits and by rules learned from the labelled ones."""
    judged = quality.judge_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def drop_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove passages of 100 bytes or more that occurred earlier in the documents."""
    cut = repeats.remove_repeats(read_table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      sha256_text(F.col("kept")).alias("kept_sha256"))


def collapse_repetitions(docs: DataFrame) -> DataFrame:
    """Runs of repeated words per document: how many, the longest, and digests of all and of the words left."""
    serve_package(docs.sparkSession)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]),
                                                      F.lit("\n")))
    found = repetitions.find_repetitions(docs).withColumn("longest", longest)
    length, start, period = F.col("longest.length"), -F.col("longest.start"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        sha256_text(F.array_join(listed, "")).alias("runs_sha256"),
        sha256_text(F.col("collapsed")).alias("collapsed_sha256"))


def group_similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group embeddings with a cosine of 0.9 or more; the first of each group is kept."""
    groups = similar_vectors.similar_vectors(read_table(spark, base_dir, "embeddings"), least_cosine=0.9)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def align_tokenizers(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Align the tokens of two tokenizers in every document and score the links by how common they are."""
    first, second = (os.path.join(folder or os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_FILES)
    aligned = token_alignment.align_documents(read_table(spark, base_dir, "documents"), bpe.Vocabulary.read(first),
                                              token_alignment.PieceModel.read(second))
    return token_alignment.score_documents(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
