"""From raw documents to packed training sequences, in five stages.

Each stage takes and returns the columns of ``documents``; the last returns the pieces of
documents with their token ids, their place in the training sequences, and the language and
source of their document. What a stage returns is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import language_id, line_dedup, mixing, near_duplicates, packing
from wayfarer.llm.jobs import default_tokenizer
from wayfarer.llm.staging import stage
from wayfarer.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents without a letter and fill ``lang`` where it is null.

    Where no document names its language there is nothing to learn from, and ``lang`` becomes ``und``.
    """
    found = language_id.predict(docs.where(F.col("text").rlike(r"\p{L}")), language_id.train(docs))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines that many documents of one source share; every document stays."""
    return line_dedup.drop_boilerplate(docs, "source").withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    copies = near_duplicates.near_duplicates(docs).where(~F.col("kept"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Read small sources up to twice, so that the largest does not drown them; every document stays."""
    return mixing.mix(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of every document in sequences of 2048; ``ids`` holds those of each piece.

    A document that is read twice has the pieces of both readings, told apart by ``reading``.
    """
    docs = docs.withColumn("reading", F.monotonically_increasing_id())
    pieces = packing.document_pieces(docs, default_tokenizer(), with_ids=True, keep=("reading", "lang", "source"), remember=False)
    return packing.pack(pieces)


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_boilerplate_lines", drop_boilerplate_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
