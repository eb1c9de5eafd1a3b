"""The corpus pipeline, stage by stage, on a small invented corpus."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpora import odd_rows, prose, table


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    rng = random.Random(11)
    clean = [(1000 + i, prose(rng, 400, 5000), f"s{i % 2}") for i in range(30)]
    copies = [(2000 + i, text, source) for i, (_, text, source) in enumerate(clean[:10])]
    near = [(3000 + i, text + " end", source) for i, (_, text, source) in enumerate(clean[10:15])]
    docs = table(spark, f"{tmp_path}/documents.parquet", odd_rows() + clean + copies + near)
    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == before.columns
        kept[name] = Counter(r["doc_id"] for r in docs.collect())
    assert {i for i, _, _ in clean} <= set(kept["quality rules"])
    assert not {60, 61, 62, 65} & set(kept["quality rules"])
    exact = kept["exact dedup"]
    assert {i for i, _, _ in copies + clean[10:]} <= set(exact) and not {i for i, _, _ in clean[:10]} & set(exact)
    assert max(exact.values()) == 1
    assert {i for i, _, _ in clean[15:]} <= set(kept["SimHash near-dedup"])
    assert set(kept["mixing sources to target weights"]) <= set(kept["SimHash near-dedup"])
    assert sum(kept["byte-level BPE encoding and decoding"].values()) == sum(kept["mixing sources to target weights"].values())


def test_mixing_cuts_no_text(spark, tmp_path):
    """Sources a, b and c weigh 1, 2 and 3; the 1207 words are shared out so, to
    within half a text of 40 words."""
    rows = [(100 * k + i, " ".join(f"{source}{i}w{j}" for j in range(40)), source)
            for k, source in enumerate("abc") for i in range(10)]
    rows += [(900, "a " * 7, "a")]
    mixed = corpus_pipeline.mix_sources(spark, table(spark, f"{tmp_path}/t", rows), str(tmp_path)).collect()
    assert {r["text"] for r in mixed} <= {text for _, text, _ in rows}
    words = Counter()
    for r in mixed:
        words[r["source"]] += len(r["text"].split())
    for weight, source in enumerate("abc", 1):
        assert abs(words[source] - 1207 * weight / 6) <= 20.5


def test_run_handles_an_empty_table(spark, tmp_path):
    table(spark, f"{tmp_path}/documents.parquet", [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
