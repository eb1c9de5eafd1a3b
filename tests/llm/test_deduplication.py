"""Exact, passage, byte-string and near-duplicate removal against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerlens.llm import exact_dedup, simhash, suffix_dedup, window_dedup
from ledgerlens.llm.components import connected_components
from tests.llm.corpora import mixed_rows, odd_rows, prose, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    return table(spark, str(tmp_path_factory.mktemp("docs") / "t"), mixed_rows())


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory):
    return table(spark, str(tmp_path_factory.mktemp("docs") / "t"), odd_rows())


@pytest.fixture(scope="module")
def no_docs(spark, tmp_path_factory):
    return table(spark, str(tmp_path_factory.mktemp("docs") / "t"), [])


def test_exact_duplicates_match_grouping_by_text(docs):
    groups = defaultdict(list)
    for i, text, _ in mixed_rows():
        groups[lower_ascii(text or "")].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), sha(text.encode())) for text, ids in groups.items() for i in ids}
    found = exact_dedup.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {tuple(r) for r in found.collect()} == expected


def test_exact_duplicates_keep_one_row_of_each_text_with_repeated_and_null_ids(odd_docs):
    rows = exact_dedup.exact_duplicates(odd_docs).collect()
    assert len(rows) == len(odd_rows())
    assert set(Counter(r["text_sha256"] for r in rows if r["kept"]).values()) == {1}
    assert len({r["text_sha256"] for r in rows}) == sum(r["kept"] for r in rows)


def test_grace_hashing_splits_until_tables_fit():
    rng = random.Random(3)
    contents = [str(rng.randrange(300)).encode() * 40 for _ in range(2000)]
    records = [(hashlib.sha256(c).digest(), c, 1, i, i) for i, c in enumerate(contents)]
    found = {text: (copies, top) for _, text, copies, top, _ in exact_dedup.grace_fold(records, table_bytes=2000)}
    last = {c: i for i, c in enumerate(contents)}
    assert found == {c: (n, last[c]) for c, n in Counter(contents).items()}


def test_equal_digests_of_unlike_texts_stay_apart():
    records = [(b"\0" * 32, text, 1, i, i) for i, text in enumerate([b"a", b"b", b"a", b"c"])]
    assert {(r[1], r[2]) for r in exact_dedup.grace_fold(records, table_bytes=1)} == {(b"a", 2), (b"b", 1), (b"c", 1)}


def without_repeats(items: list, width: int, seen: set) -> list[bool]:
    """Which items lie in a window that started earlier."""
    gone = [False] * len(items)
    for at in range(len(items) - width + 1):
        window = tuple(items[at:at + width])
        if window in seen:
            gone[at:at + width] = [True] * width
        seen.add(window)
    return gone


@pytest.mark.parametrize("hash_bits", [64, 5])  # with 5 bits, most windows share a hash with unlike ones
def test_repeated_windows_match_brute_force(docs, hash_bits):
    seen, expected = set(), {}
    for i, text, _ in mixed_rows():
        words = WORD.findall(text or "")
        gone = without_repeats(words, 20, seen)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected[i] = (len(words), sum(gone), sha(kept.encode()), kept)
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"], r["kept_text"])
             for r in window_dedup.remove_repeated_windows(docs, with_text=True, hash_bits=hash_bits).collect()}
    assert found == expected
    assert sum(e[1] for e in expected.values()) > 1000


def without_repeated_bytes(rows: list[tuple]) -> dict[int, tuple]:
    seen, expected = set(), {}
    for i, text, _ in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            if window in seen:
                gone[at:at + 100] = [True] * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False] + gone))
        expected[i] = (len(data), len(data) - len(kept), spans, sha(kept))
    return expected


def test_repeated_bytes_match_brute_force(docs):
    expected = without_repeated_bytes(mixed_rows())
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
             for r in suffix_dedup.remove_repeated_bytes(docs).collect()}
    assert found == expected
    assert sum(e[1] for e in expected.values()) > 5000


def test_a_passage_with_many_continuations_is_spread_over_the_shards(spark, tmp_path):
    rng = random.Random(12)
    passage = prose(rng, 60)
    rows = [(i, f"{prose(rng, 15)} {passage} {prose(rng, 15)}", "s") for i in range(2000)]
    docs = table(spark, f"{tmp_path}/t", rows)
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
             for r in suffix_dedup.remove_repeated_bytes(docs).collect()}
    assert found == without_repeated_bytes(rows)
    block = suffix_dedup.Stretches(docs.select("doc_id", "text").toArrow(), 100, 1 << 12, suffix_dedup.crowded_anchors(docs))
    _, unlike = np.unique(block.anchor[~block.is_copy], return_counts=True)
    assert unlike.max() < 1000


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(5)
    for trial in range(300):
        text = bytes(rng.choice(b"ab" if trial % 2 else b"abcd") for _ in range(rng.randint(0, 60)))
        data = np.frombuffer(text, np.uint8)
        order = suffix_dedup.suffix_array(data, 256)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        assert suffix_dedup.suffix_array(data.astype(np.int32), 257).tolist() == order.tolist()
        shared = suffix_dedup.common_prefixes(data, order)
        for a, b in zip(order, order[1:]):
            n = shared[b]
            assert text[a:a + n] == text[b:b + n] and text[a + n:a + n + 1] != text[b + n:b + n + 1]


@pytest.mark.parametrize("remove", [window_dedup.remove_repeated_windows, suffix_dedup.remove_repeated_bytes])
def test_passages_with_repeated_and_null_ids_keep_one_copy(odd_docs, remove):
    """A whole copy is cut from all rows but one, whatever their ids."""
    rows = remove(odd_docs).collect()
    assert len(rows) == len(odd_rows())
    assert sum(r["doc_id"] is None for r in rows) == 2
    long_id = next(i for i, t, _ in mixed_rows()[:6] if len((t or "").split()) >= 60)
    assert sorted(r["n_removed"] > 0 for r in rows if r["doc_id"] == long_id)[-1]


def brute_fingerprint(text: str | None) -> int:
    words = WORD.findall(lower_ascii(text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs):
    prints = {i: brute_fingerprint(t) for i, t, _ in mixed_rows()}
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and component[a] > component[b]:
                    component[a], changed = component[b], True
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}


def test_fingerprints_of_long_texts_count_every_shingle(monkeypatch):
    text = mixed_rows()[64][1]
    monkeypatch.setattr(simhash, "WORDS_AT_A_TIME", 100)
    assert simhash.fingerprint(text.encode()) == brute_fingerprint(text)


def test_bit_sliced_links_join_all_that_lie_within_the_radius():
    rng = np.random.default_rng(2)
    seeds = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    prints = np.array([int(s) ^ (1 << int(rng.integers(64))) for s in np.repeat(seeds, 12)], np.uint64)
    buckets = np.sort(rng.integers(0, 3, len(prints)))
    a, b = simhash.linked_pairs(buckets, prints, 2)
    assert all(buckets[i] == buckets[j] and (int(prints[i]) ^ int(prints[j])).bit_count() <= 2 for i, j in zip(a, b))

    def groups(pairs) -> list[int]:
        root = list(range(len(prints)))
        for i, j in [*pairs] * 12:
            root[i] = root[j] = min(root[i], root[j])
        return root

    near = [(i, j) for i in range(len(prints)) for j in range(i) if buckets[i] == buckets[j]
            and (int(prints[i]) ^ int(prints[j])).bit_count() <= 2]
    assert groups(list(zip(a.tolist(), b.tolist()))) == groups(near)


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(1000, i) for i in range(1001, 1100)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(chain + hub + [(5, 5)], "a long, b long")).collect()}
    assert {n for n, r in roots.items() if r == 100} == set(range(101, 161))
    assert {n for n, r in roots.items() if r == 1000} == set(range(1001, 1100))


@pytest.mark.parametrize("find", [exact_dedup.exact_duplicates, window_dedup.remove_repeated_windows,
                                  suffix_dedup.remove_repeated_bytes, simhash.near_duplicates])
def test_empty_tables_give_empty_results(no_docs, find):
    assert find(no_docs).collect() == []
