"""Quality rules, source mixing, personal data and language-model scores."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from ledgerlens.llm import masked_scoring, mixing, personal_data, quality_rules
from tests.llm.corpora import mixed_rows, odd_rows, prose, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    return table(spark, str(tmp_path_factory.mktemp("docs") / "t"), odd_rows())


def test_quality_measures_match_brute_force(spark, tmp_path):
    rows = mixed_rows() + [(100, "same line\nsame line\n\n \nother # $ line\nsame line", "s1"),
                           (101, "a b c a b c a b c d " * 30, "s1"), (102, "#$% " * 60, "s1")]
    expected = {}
    for i, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                       len(lines) - len(set(lines)), len(repeated), failed)
    found = quality_rules.measure_quality(table(spark, f"{tmp_path}/t", rows)).collect()
    assert {r["doc_id"]: tuple(r)[1:7] for r in found} == expected
    verdict = {r["doc_id"]: r["kept"] for r in found}
    assert not any(verdict[i] for i, e in expected.items() if e[-1])
    assert verdict[64] and not verdict[102]


def test_cascade_order_changes_no_verdict(docs):
    kept = {r["doc_id"] for r in quality_rules.measure_quality(docs).where("kept").collect()}
    good = quality_rules.keep_good(docs)
    assert good.columns == docs.columns
    assert {r["doc_id"] for r in good.collect()} == kept
    backwards = quality_rules.keep_good(docs, tuple(reversed(quality_rules.BASE_RULES + quality_rules.RULES)))
    assert {r["doc_id"] for r in backwards.collect()} == kept


def test_rejected_documents_are_spared_the_later_rules(docs, monkeypatch):
    """The second rule fails wherever it is evaluated, which short texts never reach."""
    monkeypatch.setitem(quality_rules.MEASURES, "trap", lambda text, tokens: F.when(
        F.size(tokens) < 100, F.raise_error(F.lit("evaluated")).cast("int")).otherwise(0))
    short = quality_rules.Rule("short", lambda m: m("n_words") < 100)
    trap = quality_rules.Rule("trap", lambda m: m("trap") > 0)
    monkeypatch.setattr(quality_rules, "by_rejections_per_cost", lambda docs, rules: list(rules))
    long = {i for i, text, _ in odd_rows() if len(WORD.findall(text or "")) >= 100}
    assert {r["doc_id"] for r in quality_rules.keep_good(docs, (short, trap)).collect()} == long
    assert {r["doc_id"] for r in quality_rules.measure_quality(docs, (short, trap)).where("kept").collect()} <= long
    with pytest.raises(Exception, match="evaluated"):
        quality_rules.keep_good(docs, (trap, short)).collect()


@pytest.mark.parametrize("text, rule", [
    ("12 345 6789 a " * 40, "few_letters"),
    ("\n".join(f"- item{i} number{i} of the{i} list{i}" for i in range(30)), "mostly_bullets"),
    ("\n".join(f"read{i} more{i} about{i} this{i} here{i} ..." for i in range(30)), "cut_lines"),
    (" ".join(f"w{i}x" for i in range(100)) + 2 * (" " + " ".join(f"again{i}" for i in range(30))), "repeated_passages"),
    (" ".join(f"word{i}" for i in range(100)), None),
])
def test_rules_reject_what_they_are_for(spark, text, rule):
    rejects = quality_rules.rejected_by(list(quality_rules.RULES), quality_rules.measured_from(F.lit(text), quality_rules.words(F.lit(text))))
    assert spark.range(1).select(rejects).first()[0] == rule


def brute_targets(sizes: dict, weights=(1, 2, 3), cap: int = 3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(cap * sizes[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full)
        target = {s: cap * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        over = {s for s in order if target[s] > cap * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


def test_mix_meets_capped_targets(docs):
    sizes = defaultdict(int)
    source_of = defaultdict(set)
    for i, text, source in odd_rows():
        sizes[source] += len(WORD.findall(text or ""))
        source_of[i].add(source)
    targets = brute_targets(sizes)
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(odd_rows())
    taken = defaultdict(int)
    for r in found:
        source = next(s for s in source_of[r["doc_id"]] if sizes[s] == r["source_size"])
        assert r["target"] == pytest.approx(targets[source])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, abs=5)


def test_mix_does_not_depend_on_partitioning(docs):
    mixed = [sorted(map(str, mixing.mix_sources(d).collect())) for d in (docs, docs.repartition(5))]
    assert mixed[0] == mixed[1]


def test_mixed_corpus_has_the_words_that_the_plan_takes(docs):
    wanted = Counter()
    for r in mixing.mix_sources(docs).collect():
        wanted[r["doc_id"]] += r["taken"]
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns
    found = Counter()
    for r in mixed.collect():
        found[r["doc_id"]] += len(WORD.findall(r["text"] or ""))
    assert +found == +wanted


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[str]:
    """The four patterns one after the other, as they are defined."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [f"ip:{m.start()}:{m.end()}" for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    found += [f"card:{m.start()}:{m.end()}" for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [f"phone:{m.start()}:{m.end()}" for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 8 <= len(digits(m)) <= 15]


def personal_rows() -> list[tuple]:
    """Invented addresses and numbers, none of which belongs to anyone."""
    rng = random.Random(6)
    pieces = ["ann.lee@mail.example.org", "a@b", "x@@y.zz", "b@c.d@e.f", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1",
              "4111 1111 1111 1111", "4111111111111112", "5500-0000-0000-0004", "+1 (414) 555-7134", "414 555 7134", "+44 20 7946 0958",
              "+1", "2021-10-05", "@", ".", "é", "\U0001f600", "-", "٣٤٥", "007.08.9.1", "+49.30.1234567"]
    return [(i, "".join(rng.choice(pieces) + rng.choice([" ", "", "\n", ", "]) for _ in range(rng.randint(0, 25))), "s")
            for i in range(300)] + [(900, None, None), (901, "a" * 20_000 + "@", "s"), (902, "1" * 6000, "s"), (903, "1 " * 3000, "s")]


def test_patterns_match_their_definitions(spark, tmp_path):
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(table(spark, f"{tmp_path}/t", personal_rows())).collect()}
    for i, text, _ in personal_rows():
        expected = plain_spans(text or "") if i != 901 else []
        row = found[i]
        assert row["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest(), text
        assert [row[f"n_{k}"] for k in personal_data.KINDS] == [sum(s.startswith(k) for s in expected) for k in personal_data.KINDS]
        assert set(expected) <= set(row["spans"].split(",") if row["spans"] else [])


def test_field_carries_a_label_to_distant_repetitions_only(spark, tmp_path):
    """The numbers are invented.  A number written plainly counts where it
    repeats a sure one, and not in a text that has it alone."""
    rng = random.Random(8)
    number = lambda: (rng.randint(200, 999), 555, rng.randint(1000, 9999))
    in_full = lambda: "or +1 ({}) {}-{}".format(*number())
    rows = []
    for i in range(80):
        a, b, c = number()
        more = " ".join(in_full() for _ in range(rng.randint(0, 3)))
        rows.append((2 * i, f"call +1 ({a}) {b}-{c} {more} now. {prose(rng, 40)} again {a} {b} {c} thanks", "s"))
        rows.append((2 * i + 1, "order {} {} {} shipped. ".format(*number()) + prose(rng, 40), "s"))
    full = {i: text.count("+1") for i, text, _ in rows}
    found = {r["doc_id"]: r["spans"].count("phone") - full[r["doc_id"]] for r in
             personal_data.find_personal_data(table(spark, f"{tmp_path}/t", rows)).collect()}
    repeated = [found[2 * i] == 1 for i in range(80)]
    alone = [found[2 * i + 1] == 0 for i in range(80)]
    assert np.mean(repeated) > 0.9 and np.mean(alone) > 0.9


def test_masked_scores_prefer_text_like_the_corpus(spark, tmp_path):
    """Held-out sentences score above the same words in random order."""
    rng = random.Random(9)
    who, does, what = ["the clerk", "a buyer", "our vendor"], ["sends", "checks", "pays"], ["the new invoice", "an old bill", "this order"]
    sentence = lambda: f"{rng.choice(who)} {rng.choice(does)} {rng.choice(what)} ."
    rows = [(i, " ".join(sentence() for _ in range(30)), "s") for i in range(600)]
    for i in range(1000, 1050):
        text = " ".join(sentence() for _ in range(10))
        words = text.split()
        rng.shuffle(words)
        rows += [(i, text, "s"), (i + 1000, " ".join(words), "s")]
    rows += [(5000, None, None), (5001, "", "s"), (5002, "zebra", "s")]
    found = {r["doc_id"]: r for r in masked_scoring.score_documents(table(spark, f"{tmp_path}/t", rows)).collect()}
    assert len(found) == len(rows)
    better = [found[i]["mean_log_likelihood"] > found[i + 1000]["mean_log_likelihood"] for i in range(1000, 1050)]
    assert np.mean(better) > 0.95
    assert found[5000]["log_likelihood"] == 0 and found[5001]["mean_log_likelihood"] is None
    assert found[5002]["n_tokens"] == 1


def found_again(text: str) -> list[str]:
    """What the field adds to the patterns' finds in a text, with weights that
    make repetitions follow their like."""
    pair = np.stack([np.zeros((5, 5)), 8 * np.eye(5)])
    own = np.zeros((personal_data.N_FEATURES, 5))
    own[0, 0] = 2
    nodes = personal_data.Mentions()
    nodes.add(0, text, personal_data.pattern_spans(text))
    best = personal_data.Field(own, pair).label(nodes).argmax(axis=1)
    return [text[s:e] for (s, e), known, label in zip(nodes.spans, nodes.known, best) if label and not known]


@pytest.mark.parametrize("text, expected", [
    ("call +49 30 1234567 or, from here, 030 1234567", ["030 1234567"]),
    ("call +1 (414) 555-7134, that is 555-7134", ["555-7134"]),
    ("555-7134, in full +1 (414) 555-7134", ["555-7134"]),
    ("call +1 (414) 555-7134; I rang 414 555 7134 2 times", ["414 555 7134"]),
    ("call +1 (414) 555-7134; in 2021 414 555 7134 was new", ["414 555 7134"]),
    ("call +1 (414) 555-7134, not 999 555-7134 or 20211005", []),
    ("write to ann.lee@mail.example.org (Ann.Lee@mail, not bob@mail or @home).", ["Ann.Lee@mail"]),
    ("5551234567@mail. is short for 5551234567@mail.example.org", ["5551234567@mail"]),
])
def test_other_forms_of_a_number_or_address_follow_the_full_one(text, expected):
    """The numbers and addresses are invented."""
    assert found_again(text) == expected


def test_short_addresses_count_only_beside_the_full_one(spark, tmp_path):
    """The addresses are invented."""
    rng = random.Random(13)
    rows = []
    for i in range(80):
        rows.append((2 * i, f"mail n{i}.lee@mail.example.org now. {prose(rng, 20)} again n{i}.lee@mail thanks", "s"))
        rows.append((2 * i + 1, f"seen by k{i}@home today. {prose(rng, 20)}", "s"))
    found = {r["doc_id"]: r["spans"].count("email") for r in
             personal_data.find_personal_data(table(spark, f"{tmp_path}/t", rows)).collect()}
    assert np.mean([found[2 * i] == 2 for i in range(80)]) > 0.9
    assert np.mean([found[2 * i + 1] == 0 for i in range(80)]) > 0.9


def test_training_learns_from_every_token(spark, tmp_path):
    words = [f"w{i}" for i in range(8)]
    docs = table(spark, f"{tmp_path}/t", [(1, " ".join(words), "s")], files=1)
    numbered = masked_scoring.number_words(docs)
    frequent = masked_scoring.hash_words(pa.array([w.encode() for w in words], pa.large_binary()))
    trained = masked_scoring.train(numbered, frequent, masked_scoring.Network.fresh())
    assert (trained.bias[:8] > 0).all() and (trained.bias[8:] < 0).all()


def test_rare_words_of_one_ending_score_by_their_own_counts(spark, tmp_path):
    """The words are invented; all but the last three rows make 200 others more frequent."""
    common = " ".join(f"w{i}" for i in range(200))
    rows = [(i, common + (" Sending" if i < 20 else ""), "s") for i in range(40)]
    rows += [(100, "w1 sending w2", "s"), (101, "w1 qxzding w2", "s"), (None, "w1 sending w2 w3 sending", "s")]
    found = {r["doc_id"]: r for r in masked_scoring.score_documents(table(spark, f"{tmp_path}/t", rows)).collect()}
    assert len(found) == len(rows) and found[None]["n_tokens"] == 5
    more = found[100]["log_likelihood"] - found[101]["log_likelihood"]
    assert more == pytest.approx(np.log(23), abs=1e-4)


def test_scores_match_a_slow_direct_computation(spark, tmp_path, monkeypatch):
    """Every token by itself, from the trained weights and plain word counts."""
    rows = [(i, text, s) for i, text, s in mixed_rows() if text is None or len(text) < 3000] + [(-5, "Sole sOLE", None)]
    weights = []
    trained = masked_scoring.train
    monkeypatch.setattr(masked_scoring, "train", lambda *a: weights.append(trained(*a)) or weights[0])
    found = masked_scoring.score_documents(table(spark, f"{tmp_path}/t", rows)).collect()
    network, texts = weights[0], {i: (text or "").encode().lower().split() for i, text, _ in rows}
    counts = Counter(word for words in texts.values() for word in words)
    number = dict(zip(counts, masked_scoring.hash_words(pa.array(list(counts), pa.large_binary())), strict=True))
    frequent = sorted(counts, key=lambda w: (-counts[w], number[w]))[:masked_scoring.FREQUENT]
    place = {word: k for k, word in enumerate(frequent)}
    ending = lambda word: masked_scoring.FREQUENT + xxh32_intdigest(word[-3:]) % masked_scoring.ENDINGS
    size = Counter()
    for word in counts.keys() - place.keys():
        size[ending(word)] += counts[word]
    expected = {}
    for i, words in texts.items():
        edge = [masked_scoring.TOKENS] * 2
        tokens = edge + [place.get(w, ending(w)) for w in words] + edge
        expected[i] = 0.0
        for k, word in enumerate(words, 2):
            hidden = np.tanh(sum(network.before[j, tokens[k + o]] for j, o in enumerate((-2, -1, 1, 2))))
            odds = np.exp(network.after @ hidden + network.bias)
            expected[i] += np.log(odds[tokens[k]] / odds.sum())
            expected[i] += 0 if word in place else np.log(counts[word] / size[tokens[k]])
    assert len(found) == len(rows)
    for r in found:
        assert r["n_tokens"] == len(texts[r["doc_id"]])
        assert r["log_likelihood"] == pytest.approx(expected[r["doc_id"]], rel=1e-4, abs=1e-4)


@pytest.mark.parametrize("apply", [quality_rules.measure_quality, quality_rules.keep_good, mixing.mix_sources, mixing.take_mix,
                                   personal_data.find_personal_data, masked_scoring.score_documents])
def test_empty_tables_give_empty_results(docs, apply):
    assert apply(docs.where("false")).collect() == []


def test_numbered_texts_are_read_back_a_few_parts_at_a_time(spark):
    long = F.expr("repeat(concat('word', id, ' '), 900000)").alias("text")  # made up; every text is a part of its own
    numbered = masked_scoring.number_words(spark.range(5).coalesce(1).select(F.col("id").alias("doc_id"), long))
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in numbered.inputFiles()]
    assert sum(f.num_rows for f in files) == 5
    assert max(f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) <= 2


def test_one_step_of_the_scoring_network_follows_the_gradient():
    network, before = masked_scoring.Network.fresh(), masked_scoring.Network.fresh()
    sides, targets = np.array([[3, 3, 5, 256], [3, 4, 5, 5], [3, 3, 0, 5]], np.int16), np.array([7, 7, 9], np.int16)
    network.learn(sides, targets, 0.3)
    hidden = np.tanh(sum(before.before[k, sides[:, k]] for k in range(4)))
    odds = np.exp(hidden @ before.after.T + before.bias)
    error = (odds / odds.sum(axis=1, keepdims=True) - np.eye(masked_scoring.TOKENS)[targets]) * 0.1
    for k in range(4):
        np.subtract.at(before.before[k], sides[:, k], (error @ before.after) * (1 - hidden ** 2))
    before.after -= error.T @ hidden
    before.bias -= error.sum(axis=0)
    assert np.allclose(network.flat(), before.flat(), atol=1e-6)
