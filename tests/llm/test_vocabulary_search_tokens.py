"""Spelling variants, ranked search and token files against brute force, on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamecat.llm import lexical, spelling, token_files

LETTERS = "abÀé"


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)) :] == b[at + (len(b) >= len(a)) :]


def vocabulary() -> Counter:
    """Words over four letters, so that most have neighbours; runs of one letter; and very long ones."""
    draw = random.Random(5)
    words = {"".join(draw.choices(LETTERS, k=draw.randint(2, 8))) for _ in range(900)}
    long = "".join(draw.choices(LETTERS, k=20_000))
    words |= {"a" * n for n in range(1, 12)} | {long, long[:9_000] + long[9_001:], "é" + long, long[:-1] + "z"}
    return Counter({word: draw.randint(1, 40) for word in sorted(words)})


def test_spelling_variants(spark):
    counts = vocabulary()
    rows = [(word, "x") for word, n in counts.items() for _ in range(n)] + [(None, "no word"), ("", "empty")]
    found = spelling.group_variants(spark.createDataFrame(rows, "word string, root string"), min_length=3, min_count=3).collect()
    kept = {word: n for word, n in counts.items() if len(word) >= 3 and n >= 3}
    near = {word: [x for x in kept if one_edit(word, x)] for word in kept}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-kept[x], x), default=None)
        form[word] = best if best and kept[best] >= 2 * kept[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    expected = {w: (n, len(near[w]), form[w], kept.get(form[w]), root(w)) for w, n in kept.items()}
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected
    assert len(found) == len(kept) and sum(x is not None for x in form.values()) > 100


def test_spelling_variants_send_no_table_whole(spark, monkeypatch):
    """The words' file is small, but not what is made from it."""
    plans, keep = [], spelling.stored
    monkeypatch.setattr(spelling, "stored", lambda df, name: plans.append(df) or keep(df, name))
    words = spark.createDataFrame([(word,) for word in ("planet", "planets", "plane", "plant") for _ in range(3)], "word string")
    plans.append(spelling.group_variants(words))
    shown = [df._jdf.queryExecution().executedPlan().toString() for df in plans]
    assert sum("SortMergeJoin" in plan for plan in shown) >= 6 and not any("Broadcast" in plan for plan in shown)


def test_spelling_variants_of_nothing(spark):
    none = spark.createDataFrame([], "word string")
    assert spelling.group_variants(none).count() == 0
    alone = spark.createDataFrame([("single",)] * 3, "word string")
    assert [(r.word, r.n_near, r.form, r.root) for r in spelling.group_variants(alone).collect()] == [("single", 0, None, "single")]


def test_words_are_runs_of_letters(spark):
    texts = spark.createDataFrame([("The Ÿ Éa-b1c ÀB×",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(spelling.letter_runs(F.col("text"))).collect()] == [["the", "Éa", "b", "c", "Àb×"], None, []]


def terms(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))


@pytest.mark.parametrize("items_per_block", [1_000, 7])
def test_ranked_search(spark, monkeypatch, items_per_block):
    monkeypatch.setattr(lexical, "ITEMS_PER_BLOCK", items_per_block)
    monkeypatch.setattr(lexical, "SCORES", 2_000)
    draw = random.Random(8)
    common = ["the", "The", "of", "Ünder", "x1", *(f"w{i}" for i in range(60))]
    passage = " ".join(draw.choices(common, k=12))
    docs = [(i, " ".join(draw.choices(common, k=draw.randint(1, 80))), 1) for i in range(150)]
    docs += [(200 + i, text, 1) for i, text in enumerate([None, "", "--", passage, passage, "of " * 5_000])]
    items = [(i, " ".join([*draw.choices(common, k=10), passage if i % 3 else ""]), "a") for i in range(25)]
    items += [(90, None, "a"), (91, "unknown", "a"), (92, "of of of", "a"), (None, "w1", "a")]

    words = {i: terms(text) for i, text, _ in docs}
    n_docs, n_terms = sum(map(bool, words.values())), sum(sum(x.values()) for x in words.values())
    df = Counter(w for x in words.values() for w in x)
    expected = []
    for item, text, _ in items:
        scores = []
        for i, own in words.items():
            m = 25 + 75 * sum(own.values()) * n_docs // n_terms
            score = sum(
                n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 8 * m))
                for w, n in terms(text).items()
                if w in own
            )
            scores += [(-score, i)] if score else []
        expected += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)]
    found = lexical.search(spark.createDataFrame(docs, "doc_id long, text string, rank int"), spark.createDataFrame(items, "item_id long, text string, score string"))
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lexical.search(none, spark.createDataFrame(items, "item_id long, text string, score string")).count() == 0


def test_items_share_sums():
    """Twenty items with the same eight terms, and one term of their own each, add the eight up once."""
    item = np.repeat(np.arange(20), 9)
    term = np.concatenate([[*range(8), 8 + i] for i in range(20)])
    plan = lexical.share(item, term, np.ones(180, np.int64), 20, 28)
    assert plan.n_leaves == 21 and all(len(nodes) == 2 for nodes in plan.parts)


def read_at(data: bytes):
    return lambda at, size: data[at : at + size]


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5_000])
def test_any_token_can_be_read_alone(n):
    draw = np.random.default_rng(n)
    ids = (draw.integers(0, 2**32, n) >> draw.integers(0, 32, n)).astype(np.uint32)
    file = token_files.TokenFile(read_at(token_files.pack(ids, np.array([7]), np.array([n]))))
    assert (file.n_docs, file.n_tokens) == (1, n) and np.array_equal(file.tokens(0, n), ids)
    assert all(file.tokens(i, i + 1)[0] == ids[i] for i in range(n))
    with pytest.raises(ValueError):
        token_files.TokenFile(read_at(bytes(64)))


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path, monkeypatch, tokenizer):
    monkeypatch.setattr(token_files, "TOKENS_PER_FILE", 3_000)
    draw = random.Random(2)
    parts = ["a", "The", "été", "漢", " ", "  ", "\n", "\t", "'s", ".", ",", "12", "²", "_", "\0", "　", "\xa0", "́", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(2_000)] + [None, "", "x" * 30_000, "word " * 20_000]
    rows = [(i, text, 0) for i, text in enumerate(texts)]
    draw.shuffle(rows)
    docs = spark.createDataFrame([*rows, (None, "no id", 0)], "doc_id long, text string, start int").repartition(5)
    files = token_files.write_tokens(docs, "byte_bpe_50k.json", str(tmp_path), end_id=2)
    stored, at = [], 0
    for row in files.orderBy("start").collect():
        file = token_files.open_tokens(row.path)
        ids, ends = file.documents()
        assert row.start == at and row.n_docs == len(ids)
        stored += zip(ids.tolist(), [x.tolist() for x in np.split(file.tokens(0, int(file.n_tokens)), ends[:-1])])
        at += row.n_tokens
    expected = [[*x.ids, 2] for x in tokenizer.encode_batch([x or "" for x in texts], add_special_tokens=False)]
    assert stored == list(enumerate(expected))
    read = token_files.read_documents(files).orderBy("id").collect()
    assert [r.n_tokens for r in read] == list(map(len, expected))
    assert [r.start for r in read] == np.cumsum([0, *map(len, expected)])[:-1].tolist()


def test_token_files_of_nothing(spark, tmp_path):
    files = token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), "byte_bpe_50k.json", str(tmp_path))
    assert files.count() == 0 and token_files.read_documents(files).count() == 0


def test_other_tokenizers_encode_whole_texts(tokenizer):
    encoder = token_files._Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert not encoder.by_piece
    assert encoder.encode(["Some words."]) == [np.array(encoder.tokenizer.encode("Some words.", add_special_tokens=False).ids, "<u4").tobytes()]
