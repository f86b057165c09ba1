"""Each operator applied with production parameters to a folder's whole ``documents.parquet``.

The operators return texts, spans and token ids. These queries reduce them to counts and digests, which are small
enough to keep and to compare between runs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doseledger.llm.corpus import text
from doseledger.llm.exact_dedup import exact_duplicates
from doseledger.llm.line_dedup import remove_repeated_lines
from doseledger.llm.mixing import mix_sources, cyclic_weights
from doseledger.llm.near_dedup import near_duplicates
from doseledger.llm.quality import fit_quality
from doseledger.llm.search import build_index
from doseledger.llm.sharding import assign_shards
from doseledger.llm.suffix_dedup import remove_repeated_strings
from doseledger.llm.tokenizer import BytePairTokenizer, read_ranks
from doseledger.llm.toxicity import fit_toxicity

SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
_ID_BYTES = 8

# DuckDB SQL equivalent of ``exact_dedup``, used as the reference in tests.
EXACT_DEDUP_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a row is in the 20% holdout set, which is excluded from training and used for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())


def standard_tokenizer(
    spark: SparkSession, folder: str | None = None
) -> BytePairTokenizer:
    """Load the tokenizer with the 50,000-token vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return BytePairTokenizer(
        spark, read_ranks(Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using a Jaccard threshold of 0.8 on four-word shingles."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words used from each document in a mix with cyclic source weights 1, 2, 3 and at most three repeats."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    ).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    documents = read_table(spark, data_dir, "documents")
    scored = fit_toxicity(documents, training_labels(spark, data_dir)).score(documents)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten BM25 matches, including self-matches, for each document whose id is divisible by 50."""
    documents = read_table(spark, data_dir, "documents")
    queries = documents.filter(F.col("doc_id") % 50 == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return build_index(documents).search(queries, k=10)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, and return the removed spans and a digest of the remainder."""
    cleaned = remove_repeated_strings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        min_length=200,
    )
    n_spans = F.size("removed_spans").cast("long")
    digest = F.sha2("kept_bytes", 256)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
        "removed_spans",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows that occur earlier in the corpus, and return the cleaned text and removed spans."""
    cleaned = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=3
    )
    return cleaned.select("doc_id", "n_lines", "n_removed", "removed_spans", "text")


def feistel_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards whose row counts differ by at most one. Duplicates are assigned individually."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"), shards=24)
    size = (F.octet_length(text()).cast("long") + _ID_BYTES).alias("size")
    text_crc32 = F.crc32(text().cast("binary")).alias("text_crc32")
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", size, text_crc32, strategy, "shard", "slot", grown_shard, "row_number"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is likely to be well formed.

    The labels map to three grades: 0 is low quality, 1 is well formed but toxic, and 2 is well formed and non-toxic.
    """
    documents = read_table(spark, data_dir, "documents")
    grade = F.col("quality") * F.when(F.col("toxic") == 1, 1).otherwise(2)
    ratings = training_labels(spark, data_dir).select("doc_id", grade.alias("grade"))
    scored = fit_quality(documents, ratings, grades=3).score(documents, min_grade=1)
    output_cols = ["expected_grade", "score", "kept", "tail_probabilities"]
    return scored.select("doc_id", held_out().alias("held_out"), *output_cols)


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    tokens = standard_tokenizer(spark).round_trip(F.col("text")).alias("tokens")
    encoded = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", tokens)
        .select("doc_id", "tokens.*")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
