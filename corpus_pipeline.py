"""Corpus preparation: from raw documents to token ids, in five stages.

Every stage works on all documents that the one before kept, and its result is
written as Parquet before the next one reads it:

1. documents that the classifier finds toxic are removed;
2. of each group of near-duplicates one document stays;
3. personal data is replaced by its kind;
4. small sources are repeated up to the mix's limit, and rows are put in the
   order of the mix;
5. texts become token ids, and each is checked to decode to its text.

All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import bpe, mixing, personal_data, queries, simhash, toxicity
from encore.session import work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score is below the threshold."""
    model = queries.toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, model, queries.TOXIC_FROM)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Rows are told apart by two hashes of all their columns, so documents without an
    id or with the id of another one are kept like any other.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    hashed = docs.select(row, "doc_id", "text", *[F.xxhash64(F.lit(i), *docs.columns).alias(f"hash{i}") for i in (1, 2)])
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "hash1", "hash2").alias("place")
    groups = simhash.near_duplicate_groups(hashed.select(place, "text"), id_col="place")
    kept = (groups.where("place = component_id").groupBy("place.hash1", "place.hash2")
            .agg(F.count(F.lit(1)).alias("copies")))
    found = hashed.select("doc", "hash1", "hash2").join(kept, ["hash1", "hash2"])
    repeated = found.where("copies > 1").dropDuplicates(["hash1", "hash2"])
    return found.where("copies = 1").unionByName(repeated).select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts, and count their characters anew."""
    clean = personal_data.redact(docs, personal_data.fit_field(docs))
    return clean.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Read small sources up to one and a half times, in one interleaved order."""
    return mixing.mix_sources(docs, max_repeats=1.5).orderBy("mix_position").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    return bpe.encode_texts(docs, bpe.BytePairEncoder(queries.tokenizer_path()), check_col="round_trip")


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result lies in a new folder of the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
