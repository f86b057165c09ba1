"""Tests that each pipeline stage processes the previous stage's output. The toxic text is synthetic."""

import random
from collections import Counter

import corpus_pipeline
from doseledger.session import stage
from tests.compare import collect_rows
from tests.llm import corpora
from tests.records import make_dataframe

SCHEMA = "doc_id long, text string, source string"


def write_labels(spark, data_dir, labels) -> str:
    make_dataframe(spark, "doc_id long, toxic int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(15)
    clean = [(doc_id, corpora.generate_text(rng, 150)) for doc_id in range(100, 250)]
    toxic = [
        (doc_id, f"{corpora.generate_text(rng, 80)} blorgh snarf blorgh")
        for doc_id in range(300, 330)
    ]
    duplicate = (400, clean[0][1].replace("w", "W"))
    near_duplicate = (401, corpora.apply_random_edits(rng, clean[1][1], 1))
    texts = [
        *clean,
        *toxic,
        duplicate,
        near_duplicate,
        *corpora.edge_case_texts(),
        *corpora.edge_case_ids("a b c"),
    ]
    data_dir = write_labels(
        spark,
        tmp_path,
        [(doc_id, int(doc_id >= 300)) for doc_id, _ in [*clean[::2], *toxic[::2]]],
    )
    docs = make_dataframe(
        spark, SCHEMA, [(*row, rng.choice(["a", "b", None])) for row in texts]
    )
    docs = corpora.with_conflicting_columns(docs)

    columns = docs.columns
    id_counts = [Counter(doc_id for doc_id, _ in texts)]
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(transform(spark, docs, data_dir), name)
        id_counts.append(
            Counter(doc_id for (doc_id,) in collect_rows(docs.select("doc_id")))
        )
    assert id_counts[0] - id_counts[1] == Counter(range(300, 330))
    assert id_counts[1] - id_counts[2] == Counter(
        [100, 1, 1, None, None, -5, 9001, 9002]
    )
    assert id_counts[2] - id_counts[3] == Counter([401, 9009])
    assert id_counts[4] != id_counts[3] and all(
        count <= 3 * id_counts[3][doc_id] for doc_id, count in id_counts[4].items()
    )
    assert id_counts[5] == id_counts[4]
    assert docs.filter("NOT round_trips OR n_tokens = 0").isEmpty()


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_dataframe(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    tokens = corpus_pipeline.run(spark, write_labels(spark, tmp_path, []))
    assert tokens.isEmpty() and "token_ids" in tokens.columns
