"""Small invented corpora for the tests of the text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# The last columns are named like what the operators compute, to show that they don't clash.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, row string, digest string, "
          "key string, size string, words string, block string, bucket string, print string")


def table(spark: SparkSession, folder: str, rows: list[tuple], files: int = 3) -> DataFrame:
    """Documents of (doc_id, text, source), read from Parquet files as in production."""
    data = [(i, text, "en", source, None if text is None else len(text), *["x"] * 8) for i, text, source in rows]
    df = spark.createDataFrame(data, SCHEMA)
    df.repartition(files).write.parquet(folder)
    return spark.read.parquet(folder)


def prose(rng: random.Random, n_words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{min(int(rng.expovariate(0.02)), vocabulary)}{'.' if rng.random() < 0.1 else ''}"
                    for _ in range(n_words))


def mixed_rows(seed: int = 1) -> list[tuple]:
    """Prose with exact and near copies, shared passages, and odd rows: nulls,
    empty and blank texts, other white space, a long text, and repeated rows."""
    rng = random.Random(seed)
    shared = prose(rng, 60)
    rows: list[tuple] = []
    for i in range(40):
        text = prose(rng, rng.randint(1, 150))
        if i % 4 == 0:
            text = f"{text}\n{shared}\r\n{prose(rng, 20)}"
        rows.append((i, text, f"s{i % 5}"))
    for i in range(40, 60):
        text = rows[i - 40][1]
        rows.append((i, text.upper() if i % 2 else text + " tail", "s1"))
    rows += [(60, None, None), (61, "", "s2"), (62, " \t\n", "s2"), (63, "  é ß Ä ä 漢字 \U0001f600", "é"),
             (64, prose(rng, 6000), "s1"), (65, "ab " * 300, "s3"), (66, "x" * 700, "s3"),
             (67, "one\x0btwo\x0cthree\x1cfour", None), (68, "a b", "s2")]
    return rows


def odd_rows() -> list[tuple]:
    """The mixed rows, some of them twice, and ids that are null."""
    rows = mixed_rows()
    return rows + rows[:6] + [(None, rows[0][1], "s1"), (None, None, None)]
