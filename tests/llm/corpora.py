"""Small test corpora. All text here is synthetic, including the abusive and corrupted examples."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.records import make_dataframe

Texts = Sequence[tuple[int | None, str | None]]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "range",
    "doc",
    "version",
    "size",
    "node",
    "content",
    "number",
    "spans",
    "lot",
    "a.`b",
]


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 3000) -> str:
    return " ".join(
        f"w{int(vocabulary ** rng.random())}é"[: rng.choice([9, 4])]
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_texts() -> Texts:
    """Return null, empty, blank, very long and unusual texts, each with a unique id."""
    long_text = generate_text(random.Random(0), 40_000)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "one",
        "ONE",
        "É",
        "é",
        "a\x00b c 😀",
        "z" * 3000,
        long_text,
        long_text + " more",
    ]
    return list(zip([-5, 2**40, *range(9000, 9010)], texts, strict=True))


def edge_case_ids(text: str) -> Texts:
    """Return rows covering an exact duplicate, an id with two different texts, and null ids."""
    return [
        (1, text),
        (1, text),
        (2, text),
        (2, "something else"),
        (None, text),
        (None, "nothing alike"),
        (None, None),
    ]


def documents(spark: SparkSession, texts: Texts) -> DataFrame:
    return make_dataframe(spark, "doc_id long, text string", texts)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return df.select(
        "*",
        *extra_columns,
        F.create_map(F.lit("k"), F.lit(None).cast("int")).alias("tags"),
    )


def assert_extra_columns_preserved(result: DataFrame) -> None:
    rows = result.toArrow().to_pylist()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def sample_texts(data_dir: str) -> Texts:
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
