"""The training-data operators run over the tables of a data folder.

Each function takes ``(spark, data_dir)`` and works on every row and the whole
texts of its table.  Tokenizer files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import bpe, extraction, language_model, mixing, neighbours, personal_data, pieces, simhash, topk, toxicity, wordpiece


def _held_out(parts: int, part: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == part


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


TOXIC_FROM = 0.3  # a document with this score or more counts as toxic


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn from the ``toxic`` labels of three quarters of the documents, chosen by a checksum of their id.

    Documents labelled toxic are the positives; the unlabelled texts are drawn
    from all documents of those quarters, whatever their label.  The class prior is the share of toxic documents among the labelled.
    """
    known = (labels.where(F.col("toxic").isNotNull() & ~_held_out(4, 2))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = known.where("toxic = 1")
    learning = docs.where(~_held_out(4, 2)).select("doc_id", "text", F.length("text").alias("length"))
    return toxicity.fit_toxicity(learning.join(toxic, "doc_id", "left_semi"), learning, prior, length_col="length")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = toxicity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return (toxicity.toxicity_scores(docs, model)
            .select("doc_id", _held_out(4, 2).alias("held_out"), "score",
                    (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth embedding."""
    return neighbours.nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading order of all documents, with small sources read up to twice."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, max_repeats=2.0).drop("text")


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest integer inner products of every hundredth embedding."""
    return topk.exact_top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    automaton = wordpiece.PieceAutomaton(wordpiece.byte_level_pieces(tokenizer_path()))
    return wordpiece.token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), automaton)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    texts = extraction.extract_text(pages.select("page_id", "url", "html"), extraction.fit_content_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scores = language_model.language_model_scores(docs, ~_held_out(10, 0))
    return scores.withColumn("held_out", _held_out(10, 0))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern matches, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tagged = personal_data.tag_personal_data(docs, personal_data.fit_field(docs))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return tagged.select("doc_id", *map(count, personal_data.KINDS),
                         F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoder = bpe.BytePairEncoder(tokenizer_path())
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = (bpe.encode_texts(docs, encoder)
             .withColumn("n_tokens", F.expr("cast(octet_length(token_ids) / 4 AS bigint)"))
             .withColumn("ids_sha256", F.sha2("token_ids", 256)))
    return (bpe.decode_tokens(coded, encoder)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    listed = F.concat_ws(",", F.col("piece_ids").cast("array<string>"))
    return (pieces.decode_pieces(pieces.encode_pieces(docs, model), model)
            .select("doc_id", F.size("piece_ids").cast("bigint").alias("n_tokens"),
                    F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
                    F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
