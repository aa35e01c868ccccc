"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables, and
processes the full output of the previous stage. All stages except the last preserve the columns of
`docs`, regardless of their names, and every stage returns an empty DataFrame for empty input.
Text is never truncated; only packing splits it, into chunks that preserve all of its tokens.
"""

from pyspark.sql import DataFrame, SparkSession

from monthfold.llm.jaccard_join import drop_near_duplicates
from monthfold.llm.quality import drop_low_quality
from monthfold.llm.queries import packing_plan, read_table, train_toxicity_model
from monthfold.llm.toxicity import drop_toxic
from monthfold.sources.scratch import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null or empty text. Does not deduplicate."""
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on `sf_dir` labels. Rows with no words are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate cluster. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a sequence. Null or empty text counts as one token."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark, name).path}/rows"
        # Clean up the stage's intermediate tables as soon as its output is written.
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
