"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shrinkfit.sources.tables import create_small_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally, plus some that need quoting.
CLASHING_NAMES = (
    "doc",
    "variant",
    "spans",
    "key",
    "node",
    "first",
    "cut",
    "digest",
    "result",
    "_salt",
    "a.b",
    "x`y",
)


def words(rng: random.Random, count: int) -> list[str]:
    syllables = ["ka", "lo", "Mi", "né", "tu", "ßa", "ri", "ven", "質", "osh"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 6))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
    return edited


def generate_duplicate_texts(seed: int = 0) -> list[tuple[int, str | None]]:
    """Generate documents with exact and near duplicates, shared passages, internal repetition and edge cases."""
    rng = random.Random(seed)
    passages = [words(rng, size) for size in (19, 20, 21, 33, 70)]
    bodies = [words(rng, rng.randint(1, 150)) for _ in range(40)]
    bodies += [
        words(rng, rng.randint(0, 30))
        + rng.choice(passages)
        + words(rng, rng.randint(0, 9))
        for _ in range(90)
    ]
    bodies += [
        apply_random_edits(rng, rng.choice(bodies), rng.randint(0, 4))
        for _ in range(80)
    ]
    bodies += [
        apply_random_edits(rng, bodies[0] + bodies[1], rng.randint(0, 5))
        for _ in range(40)
    ]
    bodies += [passages[3] * 3, ["ha"] * 90, ["ha", "ho"] * 60, ["x" * 700]]
    texts = [
        "".join(
            word + rng.choice([" "] * 200 + ["\n", "\t ", "\x0b\r"]) for word in body
        )
        for body in bodies
    ]
    texts += rng.choices(texts, k=30) + [
        text.upper() for text in rng.choices(texts, k=5)
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n",
        "One",
        "one",
        "one two",
        "a\xa0b\x1cc",
        "\0" * 130,
        "\0" * 101 + "!",
    ]
    rng.shuffle(texts)
    return list(zip(rng.sample(range(-500, 10**12, 10**8), len(texts)), texts))


def create_documents_df(
    spark: SparkSession,
    rows: list[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_clashing_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns that collide with internal column names, plus upper-case variants of the given output columns."""
    names = [*CLASHING_NAMES, *map(str.upper, output_cols)]
    return df.select("*", *[F.lit(name).alias(name) for name in names])


def assert_columns_preserved(result_df: DataFrame, *output_cols: str) -> None:
    """Assert that the colliding columns kept their values and that those named like output columns were replaced."""
    assert [name for name in result_df.columns if name.lower() in output_cols] == list(
        output_cols
    )
    assert all(
        row[name] == name for row in result_df.collect() for name in CLASHING_NAMES
    )
