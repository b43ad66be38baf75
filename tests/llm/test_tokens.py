import hashlib
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skillcast.llm import bpe_automaton, token_counts
from skillcast.llm.vocabularies import default_path

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)


def odd_texts():
    pick = random.Random(5)
    characters = "aab bcd '  s\n\t\r\x0b1²!<>|éß 　\x85\x1c़字"
    texts = ["".join(pick.choices(characters, k=pick.randrange(60))) for _ in range(2000)]
    texts += ["".join(f"x{chr(c)} {chr(c)}b" for c in range(i, i + 64)) for i in range(1, 0x3200, 64)]
    texts += ["", "a <|endoftext|> b<|endoftext|><|endoftext|>", "a" * 5000, " " * 700, "ha" * 999]
    return texts + ["it's we'll I'M they're", "ab cd " * 20_000, "ab  cd\n" * 9000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_path())


def test_automaton_equals_library(library):
    with open(default_path(), "rb") as file:
        automaton = bpe_automaton.compile_automaton(file.read())
    for text in odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        packed = automaton.encode(text)
        assert packed == struct.pack(f"<{len(ids)}I", *ids), text[:50]
        assert automaton.decode(packed) == library.decode(ids, skip_special_tokens=False)


def test_digests_of_documents(documents, library):
    texts = [None, "", "two words", "two words", "é" * 300]
    rows = bpe_automaton.token_digests(documents(texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_pipeline_ends_with_token_ids(spark, documents, library):
    texts = [None, "two  words\n", "é" * 300]
    _, stage = corpus_pipeline.STAGES[-1]
    rows = stage(spark, documents(texts), "").orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        ids = list(struct.unpack(f"<{row.n_tokens}I", row.ids))
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert (row.text, row.lang, row.source) == (text or "", "en", "a")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_library(name):
    with open(default_path(name), "rb") as file:
        model = file.read()
    texts = odd_texts()
    expected = [len(e.ids) for e in Tokenizer.from_buffer(model).encode_batch(texts, add_special_tokens=False)]
    assert token_counts.count_batch(texts, model, ".json").tolist() == expected


def test_counts_by_sentencepiece(documents):
    from sentencepiece import SentencePieceProcessor

    path = default_path("piece_bpe_32k.model")
    texts = [None, "", "two  words", "a b " * 30_000]
    rows = token_counts.with_token_counts(documents(texts), path).orderBy("doc_id").collect()
    pieces = SentencePieceProcessor(model_file=path)
    assert [r.n_tokens for r in rows] == [len(pieces.encode(t or "")) for t in texts]


def test_parts_join_to_the_text():
    for text in odd_texts():
        assert "".join(token_counts.parts(text, 30)) == text
