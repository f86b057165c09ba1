"""Training data pipeline: filter toxic documents, remove exact and near duplicates, mix sources, and tokenize.

Each stage consumes the full output of the previous one, and all but the last preserve the document schema. Handling of
null, empty and duplicate rows is documented on each operator; every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseledger.llm.corpus import text
from doseledger.llm.exact_dedup import drop_exact_duplicates
from doseledger.llm.mixing import mix_sources, cyclic_weights
from doseledger.llm.near_dedup import drop_near_duplicates
from doseledger.llm.queries import (
    SOURCE_WEIGHTS,
    read_table,
    standard_tokenizer,
    training_labels,
)
from doseledger.llm.toxicity import fit_toxicity
from doseledger.session import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on ``docs`` and the training labels in ``sf_dir``, and drop the documents it flags."""
    return fit_toxicity(docs, training_labels(spark, sf_dir)).drop_toxic(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on ASCII-lowercased text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (similarity threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same word count with cyclic source weights 1, 2, 3, and shuffle. A row appears up to 3 times."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS)).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``token_ids`` and flag whether they decode back to its text. Null text has no tokens."""
    encoded_df = docs.select(
        "doc_id",
        "source",
        "text",
        standard_tokenizer(spark).round_trip(text()).alias("tokens"),
    )
    return encoded_df.select(
        "doc_id",
        "source",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.col("tokens.ids").alias("token_ids"),
        (F.col("tokens.decoded") == text().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("byte_pair_tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
