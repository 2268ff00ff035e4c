"""Turns a table of raw documents into packed training sequences.

The stages run one after another, each on all that the one before it kept, with a Parquet table
in the session's shared folder between them. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumbre.llm import language_id, packing, quality_model, simhash, suffix_array_dedup
from cumbre.llm.jobs import table, tokenizer_file
from cumbre.session import scratch_path

SEQUENCE, END_OF_TEXT = 1024, 2


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those of which most letters fit no known language."""
    found = language_id.identify(docs, language_id.fit(docs), into="_language")
    return found.where((F.col("_language.lang") != language_id.UNKNOWN) & (F.col("_language.score") >= 0.5)).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality model, learned from the labelled ones, scores below 0.5."""
    labels = table(spark, sf_dir, "labels").select("doc_id", "quality")
    model = quality_model.fit(quality_model.labelled_texts(docs.select("doc_id", "text"), labels))
    return quality_model.score_quality(docs, model, into="_score").where("_score >= 0.5").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs, shingle=3, distance=3)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts strings of 50 bytes and more that an earlier document has; n_chars follows the text."""
    rest = suffix_array_dedup.remove_long_repeats(docs, least=50, into="_rest", as_text=True)
    new = {"text": F.col("_rest.kept"), "n_chars": F.length("_rest.kept").cast("long")}
    return rest.select(*[new[c].alias(c) if c in new else c for c in docs.columns])


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024."""
    pieces = packing.pieces(docs, tokenizer_file("byte_bpe_50k.json").read_text(), SEQUENCE, END_OF_TEXT)
    return packing.pack(pieces, SEQUENCE)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", distinct_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents under sf_dir."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
