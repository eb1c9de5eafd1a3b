"""Token counts and byte-level BPE against the libraries' own encoders."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
import tiktoken

from ledgerlens.llm import byte_bpe, token_counts
from tests.llm.corpora import mixed_rows, odd_rows, prose, table


@pytest.fixture(scope="module")
def piece_model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return byte_bpe.read_ranks(file.read())


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    return table(spark, str(tmp_path_factory.mktemp("docs") / "t"), odd_rows())


def awkward_texts() -> list[str]:
    rng = random.Random(4)
    alphabet = list(" \t\n  ▁aeioutsnr.,'0129é漢字ß\U0001f600́\x00ＡﬁI<>") + ["the ", "ing", "</s>", "<unk>", "  "]
    return ["", " ", "  a", "a" * 900, "▁▁", "漢字" * 200, " " * 500, "=" * 777, "<|endoftext|> it's",
            *["".join(rng.choices(alphabet, k=rng.randint(1, 600))) for _ in range(150)], prose(rng, 3000)]


def test_chunks_give_the_ids_of_the_whole_text(piece_model):
    whole = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    places = token_counts.Places(piece_model)
    for text in awkward_texts():
        expected = whole.encode(text)
        for chunk, overlap in ((64, 8), (300, 32), (1 << 14, 256)):
            found = token_counts.encode_in_chunks(places, text, chunk, overlap)
            assert found.tolist() == expected, (text[:80], chunk)


def test_count_tokens_counts_whole_texts(docs, piece_model):
    encode = sentencepiece.SentencePieceProcessor(model_proto=piece_model).encode
    expected = [(i, len((t or "").encode()), len(encode(t or ""))) for i, t, _ in odd_rows()]
    found = token_counts.count_tokens(docs).collect()
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted([tuple(r)[:3] for r in found], key=key) == sorted(expected, key=key)
    assert all(r["over_limit"] == (r["n_tokens"] > 4096) for r in found) and any(r["over_limit"] for r in found)


def test_byte_encoding_equals_the_merges_by_rank(ranks):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    own = byte_bpe.ByteBpe(ranks)
    for text in awkward_texts():
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text[:80]
        assert own.decode(ids) == text.encode()


def test_encode_documents_round_trips(docs, ranks):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    digest = lambda data: hashlib.sha256(data).hexdigest()
    expected = set()
    for i, text, _ in odd_rows():
        ids = library.encode_ordinary(text or "")
        expected.add((i, len(ids), digest(np.array(ids, "<u4").tobytes()), digest((text or "").encode()), tuple(ids)))
    found = byte_bpe.encode_documents(docs, with_ids=True).collect()
    assert len(found) == len(odd_rows())
    assert {(*tuple(r)[:4], tuple(r["ids"])) for r in found} == expected


@pytest.mark.parametrize("encode", [token_counts.count_tokens, byte_bpe.encode_documents])
def test_empty_tables_give_empty_results(docs, encode):
    assert encode(docs.where("false")).collect() == []
