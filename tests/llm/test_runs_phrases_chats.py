"""Periodic runs, phrase collocations and chat formatting against slow, direct versions."""

from __future__ import annotations

import hashlib
import json
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import chat_format, collocations, periodic_runs, queries
from tests.llm.corpora import odd_rows, prose, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def slow_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all maximal runs of three periods or more."""
    found: dict = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= 3 * p:
                found.setdefault((i, j + p - i), p)
            i = max(j, i + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 40])
def test_all_runs_of_a_sequence_are_found(letters):
    rng = random.Random(letters)
    for _ in range(150):
        words = [rng.randrange(letters) for _ in range(rng.randrange(300))]
        for _ in range(rng.randrange(4)):
            if len(words) > 10:
                start, period = rng.randrange(len(words)), rng.randrange(1, len(words) // 3)
                if rng.random() < 0.4:  # a period that is itself mostly one word
                    words[start:start + period - 1] = [0] * len(words[start:start + period - 1])
                for i in range(start + period, min(len(words), start + rng.randrange(2, 7) * period)):
                    words[i] = words[i - period]
        found = periodic_runs.find_runs(np.array(words, np.int64))
        assert sorted((s, e - s, p) for s, e, p in found.T.tolist()) == slow_runs(words)


def test_repeating_passages_match_the_definition(spark, tmp_path):
    rng = random.Random(5)
    rows = odd_rows()
    for i in range(200, 240):
        words = prose(rng, rng.randint(30, 400), 50).split()
        start, period = rng.randrange(len(words) // 2), rng.randint(1, 30)
        for k in range(start + period, len(words)):
            words[k] = words[k - period]
        rows.append((i, "\t ".join(words), "s1"))
    found = queries.repeating_passages(table(spark, f"{tmp_path}/t", rows)).collect()
    expected = []
    for i, text, _ in rows:
        words = WORD.findall(text or "")
        runs = [r for r in slow_runs(words) if r[1] >= 24]
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        runs.sort(key=lambda r: (r[0], r[2]))
        expected.append((i, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                         sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)),
                         sha(" ".join(w for k, w in enumerate(words) if k not in gone))))
    assert Counter(map(tuple, found)) == Counter(expected)
    assert sum(r["n_runs"] > 0 for r in found) > 20


def slow_phrases(rows: list[tuple], least: int, top: int) -> dict:
    counts: dict = defaultdict(Counter)
    totals: Counter = Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = {}
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(100 * b >= 80 * a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result[lang, rank] = (phrase.decode(), -a, l, r, totals[lang], -score)
    return result


@pytest.mark.parametrize(("least", "top"), [(3, 2000), (8, 5)])
def test_collocations_match_the_definition(spark, least, top):
    rng = random.Random(3)
    fixed = ["New York City hall", "as well as", "in the end", "élan vital", "a a a a a", "ÀB cd"]
    rows: list[tuple] = [(None, None), ("en", ""), ("en", " .,\n"), ("fr", "a a a a a a")]
    for i in range(250):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else f"w{rng.randrange(12)}" for _ in range(rng.randrange(60))]
        text = "".join(p + rng.choice([" ", " ", " ", " ", "  ", "\t", ", ", "\n", "."]) for p in parts)
        rows.append((rng.choice(["en", "en", "de", None]), text))
    docs = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)],
                                 "doc_id long, lang string, text string, w1 string").repartition(3)
    found = collocations.find_collocations(docs, least=least, top=top).collect()
    got = {(r["lang"], r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found}
    assert got == slow_phrases(rows, least, top) and len(got) == len(found) > 10


def test_empty_tables_give_no_phrases_and_no_runs(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert collocations.find_collocations(docs).collect() == []
    assert periodic_runs.collapse_runs(docs).collect() == []


# Made-up conversations whose texts imitate the control strings of chat templates.
CHATS = [("system", "Be <s> brief\\"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "\\</s>\\\\[INST]<\\/s> é\U0001f600\n"),
         ("assistant", ""), ("us[/INST]er", "<|im_end|> < [ <<s>"), ("user", "a\\[/INST]\\")]


def test_chats_of_every_layout_read_back_as_written(spark):
    def pick(*roles: str) -> list[tuple[str, str]]:
        return [next(c for c in CHATS if c[0] == r) for r in roles]

    texts = {r: t for r, t in reversed(CHATS)}
    names = {"user": "human", "assistant": "gpt"}
    records = {
        1: ({"messages": [{"role": r, "content": t, "extra": 1} for r, t in CHATS], "source": "made up"}, CHATS),
        2: ({"conversations": [{"from": names.get(r, r), "value": t} for r, t in CHATS]}, CHATS),
        3: ({"prompt": texts["user"], "completion": texts["assistant"], "id": {"prompt": 3}}, pick("user", "assistant")),
        4: ({"instruction": texts["user"], "output": texts["assistant"]}, pick("user", "assistant")),
        5: ({"system": texts["system"], "prompt": texts["user"], "response": texts["assistant"]},
            pick("system", "user", "assistant")),
        6: ({"messages": []}, []),
        7: ({"messages": [{"content": "no role"}, {"role": "assistant"}]}, [("", "no role"), ("assistant", "")]),
        8: ({"messages": [{"role": "user", "content": "x" * 300_000 + "</s>"}]}, [("user", "x" * 300_000 + "</s>")]),
        9: ({"question": "unknown layout"}, None),
    }
    data = [(i, json.dumps(r), "x") for i, (r, _) in records.items()] + [(10, "no json", "x"), (11, None, "x"), (None, "{}", "x")]
    df = spark.createDataFrame(data, "conv_id long, record string, pieces string")
    found = {r["conv_id"]: r for r in queries.formatted_chats(df).collect()}
    assert len(found) == len(data)
    for i, (_, turns) in records.items():
        if turns is None:
            assert found[i]["turns_sha256"] is None
            continue
        learnt = "".join(t for r, t in turns if r == "assistant")
        assert tuple(found[i])[1:5] == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learnt), sha(learnt)), i
    pieces = chat_format.format_conversations(df.where("conv_id < 3")).select(F.array_join("pieces.text", "").alias("t"))
    for row in pieces.collect():
        assert row["t"].count("</s>") == row["t"].count("[INST]") == row["t"].count("[/INST]") == len(CHATS)


def test_fingerprints_tell_layouts_apart(spark):
    names = [layout.paths() for layout in chat_format.LAYOUTS]
    assert len({tuple(sorted(n)) for n in names}) == len(names)
