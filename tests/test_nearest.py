"""Similar titles and the search behind them against an exhaustive comparison."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from gamecat.operators import nearest
from gamecat.plans.common import VALID_LISTINGS_SQL
from gamecat.plans.similar import similar_titles
from tests.compare import duck


def cosines(bags: dict[int, dict[str, float]]) -> tuple[dict[int, int], np.ndarray]:
    words = {w: i for i, w in enumerate(sorted({w for bag in bags.values() for w in bag}))}
    matrix = np.zeros((len(bags), len(words)))
    for row, bag in zip(matrix, bags.values()):
        row[[words[w] for w in bag]] = list(bag.values())
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return {id_: i for i, id_ in enumerate(bags)}, matrix @ matrix.T


def check(found: dict[int, list[tuple[int, float]]], bags: dict[int, dict[str, float]], k: int) -> None:
    at, similarity = cosines(bags)
    for id_, i in at.items():
        best = np.sort(np.delete(similarity[i], i))[::-1][:k]
        got = found[id_]
        assert len({other for other, _ in got}) == len(got) and id_ not in dict(got)
        for rank, (other, value) in enumerate(got):
            assert value == pytest.approx(similarity[i, at[other]], abs=1e-9)
            assert value >= 0.9 * best[rank] - 1e-9
        assert len(got) >= min(k, int((best > 1e-12).sum()))


def test_search_compares_few_pairs(spark, monkeypatch):
    """Series with words of their own among words of natural frequencies, equal rows, and rows of common words only."""
    draw = random.Random(4)
    words = [f"w{i}" for i in range(20_000)]
    odds = [1 / (i + 1) for i in range(len(words))]
    texts = {i: draw.choices(words, odds, k=25) + draw.choices([f"s{i // 8}-{j}" for j in range(20)], k=15) for i in range(480)}
    for i in range(40):
        texts[2_000 + i] = texts[7]
        texts[3_000 + i] = draw.choices(words[:6], k=3)
    held_by = Counter(w for text in texts.values() for w in set(text))
    bags = {i: {w: n * np.log(1 + len(texts) / held_by[w]) for w, n in Counter(text).items()} for i, text in texts.items()}
    rows = [(i, [(w, float(x)) for w, x in bag.items()]) for i, bag in bags.items()] + [(-1, [])]
    pairs = []
    shared = nearest._shared
    monkeypatch.setattr(nearest, "_shared", lambda postings: pairs.append(shared(postings)) or pairs[-1])
    monkeypatch.setattr(nearest, "ROWS_PER_PART", 20)
    vectors = spark.createDataFrame(rows, "id long, terms array<struct<word string, weight double>>")
    found = defaultdict(list)
    for r in nearest.most_similar(vectors, 5, common_share=0.2).orderBy("id", "rank").collect():
        found[r.id].append((r.other, r.similarity))
    check(found, bags, 5)
    assert pairs[0].count() < len(bags) ** 2 / 2 * 0.1


def test_few_words_give_few_pairs(spark, monkeypatch):
    """Every row shares words with most others, as descriptions of one small vocabulary do; blocks are compared instead."""
    draw = random.Random(6)
    bags = {i: {f"w{w}": draw.uniform(0.1, 3) for w in draw.sample(range(60), 12)} | {f"own{i // 3}": 1.0} for i in range(400)}
    pairs = []
    shared = nearest._shared
    monkeypatch.setattr(nearest, "_shared", lambda postings: pairs.append(shared(postings)) or pairs[-1])
    monkeypatch.setattr(nearest, "ROWS_PER_BLOCK", 90, raising=False)
    monkeypatch.setattr(nearest, "PAIRS_PER_VECTOR", 10, raising=False)
    vectors = spark.createDataFrame([(i, list(bag.items())) for i, bag in bags.items()], "id long, terms array<struct<word string, weight double>>")
    found = defaultdict(list)
    for r in nearest.most_similar(vectors, 5).orderBy("id", "rank").collect():
        found[r.id].append((r.other, r.similarity))
    check(found, bags, 5)
    assert 0 < pairs[0].count() <= 10 * len(bags)


def test_search_of_nothing(spark):
    assert nearest.most_similar(spark.createDataFrame([], "id long, terms array<struct<word string, weight double>>"), 5).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_similar_titles(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck(data_dir)
    stop = {line for line, in con.execute("SELECT line FROM stopword_lines").fetchall()}
    latest = con.execute(
        f"SELECT row_no, responsename, detaileddescrip FROM ({VALID_LISTINGS_SQL}) QUALIFY row_number() OVER (PARTITION BY responsename ORDER BY row_no DESC) = 1"
    ).fetchall()
    counts = {i: Counter(w for w in (text or "").lower().split(" ") if w and w not in stop) for i, _, text in latest}
    counts = {i: c for i, c in counts.items() if c}
    titles_with = Counter(w for c in counts.values() for w in c)
    bags = {i: {w: n * np.log(1 + len(counts) / titles_with[w]) for w, n in c.items()} for i, c in counts.items()}
    names = {i: title for i, title, _ in latest}
    found = defaultdict(list)
    for r in similar_titles(spark, data_dir).orderBy("row_no", "rank").collect():
        assert (r.title, r.similar_title, r["rank"]) == (names[r.row_no], names[r.similar_row_no], len(found[r.row_no]) + 1)
        found[r.row_no].append((r.similar_row_no, r.similarity))
    assert {len(x) for x in found.values()} == {min(5, len(bags) - 1)}
    check(found, bags, 5)
