"""The operators applied to the whole tables of a folder, with production parameters.

Rows whose key falls into a fixed bucket are held out: nothing is learnt from them.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from . import (contamination, language, line_templates, mixing, neighbours, pieces, quality_classifier,
               quality_rules, simhash, source_divergence, toxicity, vector_codes)
from .sampling import bucket_of
from .settle import settled

PIECE_MODEL = "piece_bpe_32k.model"


def held_out(buckets: int, bucket: int) -> Column:
    """Whether a row is kept from learning; a row without a key is."""
    return F.coalesce(bucket_of("doc_id", buckets) == bucket, F.lit(True))


def labelled_documents(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """doc_id, text and one label of the documents that have it."""
    labels = read_table(spark, folder, "labels").select("doc_id", label).where(F.col(label).isNotNull())
    return read_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score, accepted."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out(4, 2))
    model = language.fit_languages(docs.where(~F.col("held_out")))
    return (language.detect_languages(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score", "accepted"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learnt quality of every document: doc_id, held_out, score, predicted (1 from a score of 0.3)."""
    model = quality_classifier.fit_quality(labelled_documents(spark, folder, "quality").where(~held_out(5, 0)))
    docs = read_table(spark, folder, "documents").select("doc_id", held_out(5, 0).alias("held_out"), "text")
    return (quality_classifier.score_quality(docs, model)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources takes of every document: doc_id, size, source_size, target, taken (in words)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return (mixing.with_copies(docs, weights=(5, 2, 1), max_rate=3.0)
            .select("doc_id", F.col("__size").alias("size"), F.col("__source_size").alias("source_size"),
                    F.col("__target").alias("target"), (F.col("__size") * F.col("__copies")).alias("taken")))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint, component_id."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def piece_model(model_file: str | None = None) -> str:
    """The given model file, or the 32k vocabulary in the folder that TOKENIZER_DIR names."""
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def piece_digests(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's subword ids and of the text they decode to.

    doc_id, n_tokens, ids_sha256 (decimal ids joined by commas), decoded_sha256 (UTF-8).
    """
    model_file = piece_model(model_file)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = pieces.decode_ids(pieces.encode_texts(docs, model_file), model_file)
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from a score of 0.3)."""
    model = toxicity.fit_toxicity(labelled_documents(spark, folder, "toxic").where(~held_out(4, 2)))
    docs = read_table(spark, folder, "documents").select("doc_id", held_out(4, 2).alias("held_out"), "text")
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents: doc_id, text, n_dropped."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs, dropped="n_dropped")


def quality_rules_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality_rules.judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows of every hundredth vector: query_id, rank, vec_id, score."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in passages of the benchmark.

    doc_id, n_words, n_hit, n_items, items_sha256 (of the items' sorted ids joined by commas), contaminated.
    """
    found = contamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return (found.withColumn("n_hit", hit)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every usable vector: vec_id, code, error, label_error, codebooks_sha256.

    ``label_error`` is the error of all rows with the same label, rows without one together.
    """
    codes, books = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"), keep=("label",))
    numbers = ",".join(str(x) for part in books.parts for x in part.ravel().tolist())
    codes = settled(codes)
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    return (codes.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", code.alias("code"), "error", "label_error",
                    F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms: lang, source, part, item, value, rank."""
    return source_divergence.audit_sources(read_table(spark, folder, "documents"))
