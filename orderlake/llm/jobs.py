"""Jobs over the corpus tables: each applies one operator to a whole table with production parameters.

Every job takes a session and the folder of input tables. ``documents`` has doc_id,
text, lang, source and n_chars; ``labels`` has doc_id, quality and toxic; ``pages``
has page_id, url and html; ``embeddings`` has vec_id and embedding. Rows with nulls,
repeated rows and empty tables are handled as each operator's module says.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (host_reputation, language_mixture, mixing, neighbours, pieces, quality_rules, simhash,
               subword_classifier, toxicity_chain, warc)
from .flat_text import fold

QUERY_EVERY = 50
GOOD_QUALITY = 0.5
SOURCE_WEIGHTS = [3, 1, 2]
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

SYMBOL_SHARE = 0.02
"""A page whose html has a greater share of ``#*$%`` characters counts as a bad page of its host."""


def _short_batches(spark: SparkSession) -> None:
    """Texts are long, so Python workers get few at a time; this bounds their memory, not the results."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An input table, to be handed to Python workers in short batches."""
    _short_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _learned_quality(spark: SparkSession, docs: DataFrame, folder: str) -> Column:
    model = subword_classifier.fit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), "quality",
                                   fold("doc_id", 3) != 1)
    return subword_classifier.score(docs, model)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page's html as WARC records and list the records read back."""
    pages = read_table(spark, folder, "pages")
    records = warc.read_archives(warc.write_archives(pages, warc.archive_folder(pages)), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0, k=5)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality score of every document; a third of the documents is held out from training."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"),
                       _learned_quality(spark, docs, folder).alias("score")).withColumn(
                           "predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    return docs.where(_learned_quality(spark, docs, folder) >= GOOD_QUALITY)


def piece_model() -> pieces.PieceModel:
    """The public piece vocabulary in the folder that TOKENIZER_DIR names."""
    return pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def byte_ranks() -> bytes:
    """The rank file of the public byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], BYTE_RANKS).read_bytes()


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's piece ids, their number, and whether decoding them gives back the text."""
    _short_batches(spark)
    model = piece_model()
    encoded = docs.select("doc_id", "text", pieces.encoder(spark, model)(F.col("text")).alias("piece_ids"))
    return encoded.select("doc_id", "piece_ids", F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"),
                          pieces.decoder(spark, model)(F.col("piece_ids")).eqNullSafe(F.col("text")).alias("restored"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode_documents(spark, read_table(spark, folder, "documents"), folder)


def check_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The counts, distances and verdict of the quality rules for every document."""
    return quality_rules.judge(read_table(spark, folder, "documents"))


def keep_regular(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality_rules.keep_regular(docs)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    report = mixing.mix_report(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return report.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def take_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed corpus, in which a document appears as often as the mix takes it."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that every document is of low quality, then that it is toxic, and the verdict."""
    docs = read_table(spark, folder, "documents")
    categories = {"low_quality": F.col("quality") == 0, "toxicity": F.col("toxic")}
    chain = toxicity_chain.fit(docs, read_table(spark, folder, "labels"), categories)
    scored = docs.select("doc_id", toxicity_chain.score(docs, chain, list(categories)).alias("p"))
    return scored.select("doc_id", "p.*").withColumn("toxic", F.col("toxicity") >= 0.5)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url, by rules and by its host's reputation."""
    symbols = F.length("html") - F.length(F.translate("html", "#*$%", ""))
    return host_reputation.judge_urls(read_table(spark, folder, "pages"), URL_RULES, symbols > SYMBOL_SHARE * F.length("html"))


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document; a quarter of the documents is held out from training."""
    docs = read_table(spark, folder, "documents")
    model = language_mixture.fit(docs, fold("doc_id", 4) != 2)
    found = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), language_mixture.detect(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.share").alias("score"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest doc_id of its group."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)
