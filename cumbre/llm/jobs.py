"""Corpus jobs: each reads tables under a folder and applies one operator to all of their rows."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumbre.llm import (
    byte_bpe, language_id, lexical_search, nearest, packing, quality_model, quality_rules, simhash, substring_dedup, suffix_array_dedup,
    url_filter, vector_dedup, whitening,
)
from cumbre.llm.text import in_fold

BLOCKED, ALLOWED = ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether the rule cascade keeps it."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return quality_rules.judge_quality(docs, into="quality").select("doc_id", "quality.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the rows is held out from learning."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", 4, 2)
    found = language_id.identify(docs.select("doc_id", "text"), language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of sequences of 1024 tokens, with a checksum of each piece's ids."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    pieces = packing.pieces(docs, tokenizer_file("byte_bpe_50k.json").read_text(), size=1024, end_id=2)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), size=1024)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken").read_bytes()
    tokens = byte_bpe.encode(table(spark, root, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode(tokens, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20).withColumnRenamed("id", "vec_id")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    docs = simhash.add_fingerprint(table(spark, root, "documents").select("doc_id", "text")).drop("text").checkpoint()
    groups = simhash.near_groups(docs)
    return docs.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Learned quality of every document; a third of the labels is held out from learning."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 3, 1)
    labels = table(spark, root, "labels").where(~held_out).select("doc_id", "quality")
    scored = quality_model.score_quality(docs, quality_model.fit(quality_model.labelled_texts(docs, labels)), into="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return url_filter.judge_urls(table(spark, root, "pages").select("page_id", "url"), BLOCKED, ALLOWED).drop("url")


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages of 20 words and more that occurred earlier."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_passages(docs, least=20, into="rest").select(
        "doc_id", "rest.n_words", "rest.n_removed", F.sha2(F.col("rest.kept").cast("binary"), 256).alias("kept_sha256"))


def without_long_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without strings of 50 bytes and more that an earlier document has."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return suffix_array_dedup.remove_long_repeats(docs, least=50, into="rest").select(
        "doc_id", "rest.n_bytes", "rest.n_removed", "rest.n_spans", F.sha2("rest.kept", 256).alias("kept_sha256"))


def distinct_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Which vectors of one label are nearly equal, and which one stands for each group of them."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding", "label")
    found = vector_dedup.near_duplicates(vectors, least=0.93).drop("embedding", "label")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector along the eight strongest principal components, scaled to deviation 1."""
    vectors = table(spark, root, "embeddings").select("vec_id", whitening.to_steps(F.col("embedding")).alias("x")).where("x is not null")
    model = whitening.fit(vectors.select("x"))
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(e / model.total)) for e in model.variances])
    found = whitening.whiten(vectors, model, "x").select("vec_id", "whitened.deviation", F.posexplode("whitened.values").alias("i", "whitened"))
    return found.select("vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                        explained[F.col("i")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    found = lexical_search.search(table(spark, root, "documents"), table(spark, root, "benchmark"), k=10)
    return found.withColumnsRenamed({"query": "item_id", "id": "doc_id"})
