"""Tests for the Feistel permutation and the shard assignment derived from it."""

import zlib
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from doseledger.llm import queries
from doseledger.llm.feistel import permute, unpermute
from doseledger.llm.sharding import assign_shards, row_number_at, write_shards
from tests.compare import assert_results_equal, collect_rows
from tests.llm import corpora


def assert_balanced_and_contiguous(sharded_df, n_rows: int, n_shards: int) -> None:
    assert sorted(collect_rows(sharded_df.select("slot", "shard"))) == [
        divmod(position, n_shards) for position in range(n_rows)
    ]


def test_permutation_is_invertible_for_every_domain_size(spark):
    df = spark.range(1, 130).selectExpr(
        "id AS size", "explode(sequence(0L, id - 1)) AS number"
    )
    df = df.union(
        spark.range(5).selectExpr("9000000000123 AS size", "9000000000122 - id")
    )
    permuted_df = df.withColumn(
        "position", permute(F.col("number"), F.col("size"), F.lit(7))
    )
    restored_df = permuted_df.withColumn(
        "again", unpermute(F.col("position"), F.col("size"), F.lit(7))
    )
    rows = collect_rows(restored_df)
    assert all(
        0 <= position < size and restored == number
        for size, number, position, restored in rows
    )
    assert sum(number == position for _, number, position, _ in rows) < 0.03 * len(rows)


def test_query_returns_metadata_and_shard_for_every_document(spark, small_sample):
    sharded_df = queries.feistel_shards(spark, small_sample)
    encoded = [
        (doc_id, text.encode()) for doc_id, text in corpora.sample_texts(small_sample)
    ]
    expected = sorted(
        (doc_id, len(data) + 8, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded
    )
    assert (
        sorted(
            collect_rows(
                sharded_df.select("doc_id", "size", "text_crc32", "law", "grown_shard")
            )
        )
        == expected
    )
    assert_balanced_and_contiguous(sharded_df, len(encoded), 24)


def test_query_shards_full_documents_and_computes_metadata_from_output(
    spark, small_sample, monkeypatch
):
    def assign_shards_and_corrupt_text(documents, shards):
        assert (
            documents.columns
            == queries.read_table(spark, small_sample, "documents").columns
        )
        return assign_shards(documents, shards).withColumn(
            "text", F.lit("damaged")
        )  # Simulate data corruption

    monkeypatch.setattr(queries, "assign_shards", assign_shards_and_corrupt_text)
    digests = queries.feistel_shards(spark, small_sample).select("size", "text_crc32")
    assert set(collect_rows(digests)) == {(len("damaged") + 8, zlib.crc32(b"damaged"))}


def test_shard_assignment_depends_only_on_ids_and_seed(spark):
    df = spark.range(-300, 700).toDF("doc_id")
    sharded_df = assign_shards(df, 7, seed=1)
    assert_results_equal(assign_shards(df.repartition(5), 7, seed=1), sharded_df)
    computed_row_number = row_number_at(F.col("shard"), F.col("slot"), 1000, 7, seed=1)
    assert sharded_df.filter(
        (F.col("row_number") != F.col("doc_id") + 300)
        | (F.col("row_number") != computed_row_number)
    ).isEmpty()
    assert abs(sharded_df.corr("doc_id", "slot")) < 0.1
    assert sharded_df.intersect(assign_shards(df, 7, seed=2)).count() < 10


def test_edge_case_rows_get_unique_slots(spark):
    texts = [*corpora.edge_case_ids("copy"), *corpora.edge_case_texts()]
    df = corpora.with_conflicting_columns(corpora.documents(spark, texts))
    sharded_df = assign_shards(df.withColumn("Slot", F.lit(9)), 4)
    assert_balanced_and_contiguous(sharded_df, len(texts), 4)
    corpora.assert_extra_columns_preserved(sharded_df)
    assert assign_shards(corpora.documents(spark, []), 4).isEmpty()


def test_part_files_contain_consecutive_slots_in_order(spark, tmp_path):
    write_shards(
        spark.range(50).toDF("doc_id"),
        str(tmp_path / "shards"),
        shards=2,
        rows_per_file=10,
    )
    part_files = sorted(Path(tmp_path, "shards", "shard=1").glob("part=*/*.parquet"))
    slots = [pq.ParquetFile(path).read()["slot"].to_pylist() for path in part_files]
    assert slots == [list(range(10)), list(range(10, 20)), list(range(20, 25))]
