"""The streaming byte-level BPE against the tokenizers library. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimfeatures.llm import bpe

PARTS = ["a", "the", " ", "  ", "\n", "'", "'s", "'ll", "!", "<|", "<|endoftext|>", "<|endoftext", "1", "é", "漢字", "🙂", "՘",
         "guarantee", "ing", "İ", "\t", "　", "\xa0"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.vocabulary_path())


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(bpe.vocabulary_path())


def ids_of(encoder, text):
    return np.frombuffer(encoder.encode(text), "<u4").tolist()


@pytest.mark.parametrize("part, long_word", [(1 << 16, 1 << 12), (1000, 40), (50, 20), (7, 3), (1, 1)])
def test_ids_do_not_depend_on_how_text_arrives(library, vocabulary, monkeypatch, part, long_word):
    monkeypatch.setattr(bpe, "PART_CHARS", part)
    monkeypatch.setattr(bpe, "LONG_WORD", long_word)
    draw, encoder, decoder = random.Random(part), bpe.Encoder(vocabulary), bpe.Decoder(vocabulary)
    for _ in range(150):
        some = draw.sample(PARTS, draw.randint(1, len(PARTS)))
        text = "".join(draw.choice(some) * draw.choice([1, 1, 2, 30, 300]) for _ in range(draw.randint(0, 20)))
        ids = ids_of(encoder, text)
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert decoder.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False) == text


def test_every_assigned_character(library, vocabulary):
    encoder = bpe.Encoder(vocabulary)
    for low in range(0, 0x40000, 128):
        chars = [chr(c) for c in range(low, low + 128) if not 0xD800 <= c < 0xE000]
        text = "".join(f"a{c}1{c}!{c}\t{c}'s" for c in chars)
        assert ids_of(encoder, text) == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [" " * 2_000_000 + "word", "\n" * 1_000_500 + "x", "ab" * 100_000, "!" * 70_000 + "<|endoftext|>"])
def test_words_of_any_length(library, vocabulary, text):
    assert ids_of(bpe.Encoder(vocabulary), text) == library.encode(text, add_special_tokens=False).ids


def test_a_long_word_is_encoded_in_constant_memory(vocabulary):
    encoder = bpe.Encoder(vocabulary)
    for _ in range(50):
        assert encoder.feed("abcde" * 5000)
        assert len(encoder.tail) + len(encoder.run) < 3 * vocabulary.lookahead


def test_bytes_that_are_no_text(library, vocabulary):
    ids = [*range(90, 256), *range(60, 100)]
    assert bpe.Decoder(vocabulary).decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_round_trip_of_a_table(spark, library, vocabulary):
    texts = [None, "", "one  two", "one  two", "x<|endoftext|>é"]
    table = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in bpe.round_trip(table, vocabulary).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert (rows[i].n_tokens, rows[i].ids_sha256) == (len(ids), digest)
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.round_trip(table.limit(0), vocabulary).collect() == []
