"""From raw documents to a mixed, encoded training corpus in five stages.

Each stage takes (spark, docs, tables_folder) and works on all rows its
predecessor kept. ``run`` writes every stage's rows as Parquet below the shared
checkpoint folder and hands the written table on, so a lost executor never
costs more than the stage at work. Documents without letters, null and empty ones
included, go in the first stage; rows delivered several times are one in the
third; columns that ``documents`` has beyond its usual ones are carried along up
to the last stage. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import language, line_templates, mixing, pieces, simhash
from loglens.llm.queries import piece_model
from loglens.llm.settle import written
from loglens.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or no lead of one language.

    Where no document names its language there is nothing to tell apart, and all with letters stay.
    """
    return language.keep_known_languages(docs, language.fit_languages(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out that recur across otherwise different documents; n_chars follows the text."""
    cleaned = line_templates.drop_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin the sources to their target weights."""
    return mixing.mix_sources(docs, weights=(5, 2, 1))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Subword ids of every document: doc_id, lang, source, n_tokens, piece_ids."""
    return (pieces.encode_texts(docs, piece_model())
            .select("doc_id", "lang", "source", F.size("piece_ids").cast("long").alias("n_tokens"), "piece_ids"))


STAGES = [
    ("language_identification", identify_languages),
    ("line_deduplication", drop_repeated_lines),
    ("near_deduplication", drop_copies),
    ("source_mixing", mix),
    ("subword_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
