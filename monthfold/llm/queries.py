"""Predefined queries over a directory of corpus tables, each stored as `<table>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.functions.literals import literal_array
from monthfold.llm import bpe, extraction, packing, quality, toxicity
from monthfold.llm.clustering import cluster_vectors
from monthfold.llm.embedding_dedup import find_embedding_duplicates
from monthfold.llm.jaccard_join import find_near_duplicates
from monthfold.llm.lm_scoring import score_documents
from monthfold.llm.neighbours import search_neighbours

BASE_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% holdout split, selected by hashing `doc_id`."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout split."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.train_toxicity(read_table(spark, data_dir, "documents"), labels)


def packing_plan(documents: DataFrame) -> DataFrame:
    """Assign document chunks to 2048-token sequences, replacing their token ids with a checksum."""
    chunks = packing.split_into_pieces(
        documents, bpe.BytePairCodec.load("byte_bpe_50k.json")
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors at 0.95 cosine similarity and flag one per group to keep."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base measures and whether it passes the quality rules."""
    evaluated = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), report=BASE_MEASURES
    )
    base_failed = quality.TOO_SHORT.rejects(evaluated) | quality.REPETITIVE.rejects(
        evaluated
    )
    return evaluated.select(
        "doc_id", *BASE_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    documents = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(documents, train_toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extraction.extract_main_text(
        pages, extraction.train_block_classifier(pages)
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec.load("word_bpe_49k.json")
    encoded = bpe.encode_texts(
        read_table(spark, data_dir, "documents"), codec, round_trip=True
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram backoff model."""
    return score_documents(read_table(spark, data_dir, "documents"))


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by a shingle Jaccard similarity of at least 0.75."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), count_links=False
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, heuristically minimizing the sequence count."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    ).neighbours


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to one of 16 clusters, adding the inertias and a centroid digest."""
    assignments, centroids, inertias = cluster_vectors(
        read_table(spark, data_dir, "embeddings")
    )
    serialized_centroids = literal_array(
        [",".join(map(str, centroid)) for centroid in centroids], "string"
    )
    return assignments.select(
        "*",
        F.get(literal_array(inertias, "bigint"), "cluster").alias("cluster_inertia"),
        F.lit(sum(inertias)).cast("bigint").alias("inertia"),
        F.sha2(F.get(serialized_centroids, "cluster"), 256).alias("centroid_sha256"),
    )
