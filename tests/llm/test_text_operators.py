"""Corpus operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimfeatures.llm import (
    decontamination, fingerprints, language_id, near_duplicates, packing, recurrent_model, repeats, sharding, text_likelihood,
)
from claimfeatures.llm.jobs import vocabulary

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# Odd texts, made up for the tests: null, empty, blanks only, one word,
# marks of other alphabets and the tokenizer's own end mark.
ODD = [None, "", " \t\n", "one", "É ß 漢字 🙂 naïve", "a<|endoftext|>b  don't  ", "x " * 3000]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.fixture(scope="module")
def texts():
    """Passages of few letters that repeat within and across texts."""
    draw = random.Random(3)
    parts = [[draw.choice("ab") for _ in range(150)], ["a"] * 120, ["a", "b"] * 60]
    parts += [[draw.choice("cdefghij") + draw.choice("klmn") for _ in range(200)] for _ in range(3)]
    out = []
    for _ in range(120):
        words = []
        for _ in range(draw.randint(0, 3)):
            part = draw.choice(parts)
            at = draw.randrange(len(part))
            words += part[at : at + draw.randint(20, 140)] + [draw.choice("xyz") for _ in range(draw.randint(0, 5))]
        out.append(" ".join(words))
    return out + out[:5] + ODD


def test_repeated_windows_go_from_all_but_the_first_text(spark, texts):
    first = {}
    words = [(t or "").encode().split() for t in texts]
    for i, w in enumerate(words):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    for row in repeats.repeat_report(documents(spark, texts)).collect():
        w = words[row.doc_id]
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < row.doc_id for j in range(k, k + 50)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(w), len(gone), hashlib.sha256(kept).hexdigest())


def test_benchmark_windows(spark, texts):
    items = [(1, texts[0]), (2, texts[1]), (3, "Xyz"), (4, None), (5, "!?"), (6, "B a B"), (None, "Xyz")]
    words = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().translate(LOWER))
    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[k : k + n])].add("" if item is None else str(item))
    table = spark.createDataFrame(items, "item_id long, text string")
    for row in decontamination.contamination(documents(spark, texts), table, cut=True).collect():
        w = words(texts[row.doc_id])
        hit, found = set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(found))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
        left = [x for i, x in enumerate(w) if i not in hit] if row.contaminated else w
        assert words(row.text) == left


def test_one_word_repeated_many_times(spark):
    """The work grows with the words, not with their square."""
    table = spark.createDataFrame([(1, "a " * 100_000), (2, "a a")], "item_id long, text string")
    rows = decontamination.contamination(documents(spark, ["a " * 100_000 + "b", "a " * 12 + "b", "a b"]), table).collect()
    assert {r.doc_id: (r.n_hit, r["items"]) for r in rows} == {0: (100_000, ["1", "2"]), 1: (12, ["2"]), 2: (0, [])}


def test_no_items_leave_all_clean(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert not any(r.contaminated for r in decontamination.contamination(documents(spark, ODD), empty).collect())


def test_packed_ids_are_the_tokenizers(spark, texts):
    from tokenizers import Tokenizer

    texts = [*texts, " " * 2_000_000 + "word", "\n" * 1_000_500 + "x"]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(documents(spark, texts), vocabulary()).collect()
    found, filled = collections.defaultdict(dict), collections.defaultdict(dict)
    for r in rows:
        found[r.doc_id][r.start] = np.frombuffer(r["ids"], "<u4").tolist()
        filled[r.sequence_id][r.offset] = r.length
    for i, text in enumerate(texts):
        ids = [x for start in sorted(found[i]) for x in found[i][start]]
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 0]
    for pieces in filled.values():
        offsets = sorted(pieces)
        assert offsets == [sum(pieces[o] for o in offsets[:k]) for k in range(len(offsets))]
        assert sum(pieces.values()) <= 1024


def test_near_copies_share_a_class(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    bases = [[word() for _ in range(200)] for _ in range(8)]
    texts, origin = [], []
    for i in range(60):
        copy = list(bases[i % 8])
        if i >= 8:
            copy[draw.randrange(200)] = word()
        texts.append(" ".join(copy))
        origin.append(i % 8)
    texts += [None, None, "", "", "one", "two"]
    origin += [60, 61, 62, 62, 64, 65]
    rows = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(origin))


def test_near_copies_are_found_among_texts_with_a_long_common_part(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    common = [word() for _ in range(600)]
    texts = []
    for _ in range(300):
        own = [word() for _ in range(16)]
        texts += [" ".join(common + own), " ".join(common + own[:5] + [word()] + own[6:])]
    order = draw.sample(range(600), 600)
    expected = {i: min(order.index(k), order.index(k ^ 1)) for i, k in enumerate(order)}
    rows = near_duplicates.near_duplicate_classes(documents(spark, [texts[k] for k in order])).collect()
    assert {r.doc_id: r.class_id for r in rows} == expected


def test_shards_are_even_and_keep_equal_texts(spark):
    texts = ([f"text {i // 3}" for i in range(300)] + [None] * 9 + ["hot"] * 150 + [f"own {i}" for i in range(341)])
    rows = sharding.shard_documents(documents(spark, texts)).collect()
    shards = collections.defaultdict(list)
    for r in rows:
        shards[r.shard].append(r.slot)
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
    assert {len(s) for s in shards.values()} == {20} and len(shards) == 40
    assert all(sorted(s) == list(range(20)) for s in shards.values())
    together = collections.defaultdict(set)
    for r in rows:
        together[texts[r.doc_id]].add(r.shard)
    assert sum(len(together[f"text {i}"]) > 1 for i in range(100)) <= 10


def test_likelihoods_of_whole_texts(spark, texts, monkeypatch):
    monkeypatch.setattr(text_likelihood, "HELD_WORDS", 8)
    rows = text_likelihood.text_likelihoods(documents(spark, texts)).collect()
    tokens = [[*(t or "").encode().translate(LOWER).split(), None] for t in texts]
    out = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = collections.Counter(w for i, t in enumerate(tokens) if not out[i] for w in t)
    total = sum(counts.values())
    for r in rows:
        t = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[r.doc_id], len(t), sum(counts[w] > 0 for w in t), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)


def test_the_model_beats_single_words_on_held_out_texts(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = text_likelihood.text_likelihoods(table).filter("held_out").collect()
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_the_network_learns_from_all_texts(spark, monkeypatch):
    monkeypatch.setattr(text_likelihood, "FIRST_TEXTS", 5)
    texts = [f"{'ab'[i % 2]} c d " * 40 for i in range(200)]
    table = documents(spark, texts)
    chosen = {r.doc_id for r in table.orderBy(F.xxhash64("doc_id"), "doc_id").limit(5).collect()}
    # The same word counts, with another order of words outside the first texts.
    other = documents(spark, [t if i in chosen else " ".join(sorted(t.split())) for i, t in enumerate(texts)])
    vocabulary = text_likelihood.Vocabulary(text_likelihood.word_counts(table))
    one, two = (text_likelihood.learn(t, vocabulary).weights for t in (table, other))
    assert np.abs(one["state"] - two["state"]).max() > 1e-3


def test_slopes_of_the_network():
    model = recurrent_model.RecurrentModel(5, hidden=3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    draw = np.random.default_rng(1)
    read, target, valid = draw.integers(0, 6, (4, 7)), draw.integers(0, 5, (4, 7)), draw.random((4, 7)) < 0.8

    def loss():
        state, total = np.zeros((4, 3)), 0
        for t in range(7):
            state, _ = model.step(state, read[:, t])
            total -= (model.log_probabilities(state)[np.arange(4), target[:, t]] * valid[:, t]).sum()
        return total / valid.sum()

    for key, slope in model._slopes(read, target, valid, np.zeros((4, 3))).items():
        for at in np.ndindex(slope.shape):
            kept = model.weights[key][at]
            model.weights[key][at] = kept + 1e-5
            above = loss()
            model.weights[key][at] = kept - 1e-5
            assert abs((above - loss()) / 2e-5 - slope[at]) < 1e-6
            model.weights[key][at] = kept


def test_groups_that_fit_a_shard_stay_whole(spark):
    """100 rows fit a shard: groups of 80 move as one, a group of 230 is cut into five."""
    texts = [f"group {i}" for i in range(3) for _ in range(80)] + ["large"] * 230
    texts += [f"single {i}" for i in range(4000 - len(texts))]
    held = collections.defaultdict(collections.Counter)
    for r in sharding.shard_documents(documents(spark, texts)).collect():
        held[texts[r.doc_id]][r.shard] += 1
    assert [len(held[f"group {i}"]) for i in range(3)] == [1, 1, 1]
    assert len(held["large"]) <= 5


def test_letters_are_lower_cased_in_all_scripts():
    text = "A\u0130 \u0416\u03a3x1\u4e2d"
    assert language_id.letters(text).tolist() == [ord(c) for c in "ai"] + [0] + [ord(c) for c in "\u0436\u03c3x"] + [0, 0x4E2D]
    assert len(language_id.grams("\u0130")[0])


def test_held_out_languages(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    table = spark.read.parquet(path)
    found = language_id.identify_languages(table).join(table.select("doc_id", "lang"), "doc_id").filter("held_out")
    assert found.filter("lang_pred = lang").count() >= 0.97 * found.count()
    odd = {r.doc_id: r for r in language_id.predict(documents(spark, [*ODD, "12 !"]), {"en": np.arange(3, dtype=np.uint32)}).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2, 7)] == ["und"] * 4


def test_fingerprints_merge_and_compare(spark, texts):
    a, b = F.col("a"), F.col("b")
    words = [f"w{i}" for i in range(2000)]
    row = spark.createDataFrame([(" ".join(words), " ".join(words[:1000]))], "x string, y string").select(
        fingerprints.fingerprint(F.col("x")).alias("a"), fingerprints.fingerprint(F.col("y")).alias("b")
    ).select(
        fingerprints.resemblance(a, b), fingerprints.containment(b, a), fingerprints.distinct_shingles(a)
    ).first()
    assert abs(row[0] - 0.5) < 0.15 and row[1] > 0.7 and abs(row[2] / 1996 - 1) < 0.3
    parts = spark.createDataFrame([("k", "a b c d e"), ("k", "b c d e f"), ("k", None)], "k string, t string")
    merged = fingerprints.merged(parts.select("k", fingerprints.fingerprint(F.col("t")).alias("s")), ["k"], "s").first()
    whole = spark.createDataFrame([("a b c d e f",)], "t string").select(fingerprints.fingerprint(F.col("t")).alias("s")).first()
    assert merged["s"] == whole["s"]
