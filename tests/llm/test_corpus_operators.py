"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gamecat.llm import decontamination, lines, mixing, near_duplicates, personal_data, repeats, sharding, tables, tokens, topk, toxicity
from gamecat.llm import words as words_module

SCHEMA = "doc_id long, text string, source string, extra string"
WORDS = [f"w{i}" for i in range(400)]


def texts() -> list[str | None]:
    """Random texts with exact and near copies, shared passages, and odd ones."""
    draw = random.Random(3)
    made = [" ".join(draw.choices(WORDS, k=draw.randint(1, 120))) for _ in range(40)]
    long = " ".join(draw.choices(WORDS, k=150))
    changed = long.split()
    changed[70] = "other"
    passage = " ".join(draw.choices(WORDS, k=50))
    odd = [None, "", " \t\n", "one", "One", "ü" * 3, "a\x0bb\x0cc", "x" * 50_000, "é w1, w2"]
    return [*made, long, " ".join(changed), long, *(f"{passage} {i}\n{passage}" for i in range(3)), " ".join([passage, long] * 40), *odd, *odd]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Stored documents: repeated rows, a null id, one source with most rows, and a column with an awkward name."""
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 11 // 8}", "x") for i, text in enumerate(texts())]
    rows += [(500, "same row", "s0", None)] * 2 + [(None, "no id", "s1", None)]
    path = str(tmp_path_factory.mktemp("docs"))
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@pytest.fixture()
def empty(spark, docs, tmp_path):
    docs.limit(0).write.parquet(str(tmp_path / "none"))
    return spark.read.schema(docs.schema).parquet(str(tmp_path / "none"))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_word_hashes_tell_words_apart():
    got = words_module.split(pa.array(["a b", None, "b", "", " ab  b "]))
    assert got.first.tolist() == [0, 2, 2, 3, 3, 5]
    a, b, b2, ab, b3 = got.hashes.tolist()
    assert b == b2 == b3 and len({a, b, ab}) == 3


def test_row_numbers_do_not_depend_on_splits(spark, docs):
    def numbers() -> dict:
        found = tables.numbered(docs)
        return {r.doc_id: r[tables.ROW] for r in found.where("doc_id < 500").collect()}

    whole = numbers()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert numbers() == whole and len(set(whole.values())) == len(whole)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_repeated_passages(docs, empty):
    rows = docs.collect()
    seen = Counter(tuple(w[i : i + 35]) for w in map(split, (r.text for r in rows)) for i in range(len(w) - 34))
    expected = Counter()
    for r in rows:
        w = split(r.text)
        gone = {i + k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(35)}
        expected[r.doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    found = repeats.remove_repeats(docs)
    assert found.columns == [*docs.columns, "cleaned"]
    assert Counter((r.doc_id, *r.cleaned) for r in found.collect()) == expected
    assert repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("group_limit", [1_000, 4])
def test_near_duplicates(docs, empty, group_limit):
    """Small groups, and groups that must branch and be cut into tiles, give the same classes."""
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets = {}
    for r in rows:
        w = split((r.text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[r.doc_id] = {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
    found = near_duplicates.group_near_duplicates(docs, 85, 3, group_limit=group_limit).collect()
    assert {r.doc_id: (r.near.n_shingles, r.near.component) for r in found if r.doc_id is not None} == {
        i: (len(sets[i]), smallest[i]) for i in sets
    }
    assert sum(r.near.kept for r in found) == len(set(smallest.values())) + 1
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_pairs_at_the_threshold_meet_in_large_groups(spark):
    """1,000 pairs of signatures made up for the test; a pair agrees only where it agrees with most others."""
    draw = np.random.default_rng(4)
    values = draw.integers(1, 2**32, (1_000, 2, near_duplicates.FUNCTIONS))
    values[np.broadcast_to(draw.random((1_000, 1, near_duplicates.FUNCTIONS)) < 0.8, values.shape)] = 0
    rows = [(i, bytearray(x.astype(">u4").tobytes())) for i, x in enumerate(values.reshape(2_000, -1))]
    nodes = spark.createDataFrame(rows, "node long, signature binary").withColumn("n_shingles", F.lit(50))
    paths = defaultdict(set)
    for path, node in near_duplicates.candidate_groups(nodes, 0.8, 0.99999, 100).toPandas().itertuples(index=False):
        paths[node].add(path)
    assert all(paths[i] & paths[i + 1] for i in range(0, 2_000, 2))


def test_text_at_the_threshold_meets_a_large_group_of_near_copies(spark):
    """In 20 groups of 150 near copies each, a text that agrees with them in 85 of 100 values; signatures made up for the test."""
    draw = np.random.default_rng(9)
    rows, limit = [], 100
    for group in range(20):
        base = draw.integers(0, 2**32, near_duplicates.FUNCTIONS)
        for i in range(151):
            other = draw.random(len(base)) < (0.15 if i == 150 else 0.003)
            rows.append((group * 1_000 + i, bytearray(np.where(other, draw.integers(0, 2**32, len(base)), base).astype(">u4").tobytes()), 50))
    nodes = spark.createDataFrame(rows, "node long, signature binary, n_shingles long")
    paths = defaultdict(set)
    for path, node in near_duplicates.candidate_groups(nodes, 0.85, 0.99999, limit).toPandas().itertuples(index=False):
        paths[node].add(path)
    for group in range(0, 20_000, 1_000):
        assert paths[group + 150] & set().union(*(paths[group + i] for i in range(150)))


def test_benchmark_overlap(spark, docs, empty):
    long = next(r.text for r in docs.collect() if r.doc_id == 40).split()
    items = [(1, " ".join(long[20:34]).upper()), (2, "one"), (None, " ".join(long[50:60])), (3, None), (4, "absent words"), (5, "")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r.overlap for r in decontamination.find_items(docs, items).collect()}
    assert found[40].n_hit == 24 and found[40]["items"] == ["1"]
    assert found[next(i for i, t in enumerate(texts()) if t == "One")]["items"] == ["2"]
    assert found[500].n_hit == 0 and len(found) == docs.select("doc_id").distinct().count()
    assert decontamination.find_items(empty, items).count() == 0
    assert {r.overlap.n_hit for r in decontamination.find_items(docs, items.limit(0)).collect()} == {0}


CLASHING = ["__row", "shard", "first", "parts", "cell", "label", "group", "order", "id", "n", "path"]
OPERATORS = {
    "near duplicates": near_duplicates.group_near_duplicates,
    "repeats": repeats.remove_repeats,
    "template lines": lines.drop_template_lines,
    "personal data": personal_data.find_personal_data,
    "sources": mixing.mix_sources,
    "shards": lambda docs: sharding.deal(docs, 3),
    "shards in order": lambda docs: sharding.deal(docs, 3, order_col="order"),
    "benchmark": lambda docs: decontamination.find_items(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    "toxicity": lambda docs: docs.withColumn("score", toxicity.toxicity(F.col("text"), toxicity.toxicity_model(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_other_columns_may_have_any_name(spark, tmp_path, name):
    texts = ["one two three four five six", "one two three four five six", None, "", "a@b.example 10.0.0.1"]
    rows = [(i, text, "s", *range(i, i + len(CLASHING))) for i, text in enumerate(texts)]
    columns = ["doc_id", "text", "source", *CLASHING]
    spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{c}` long" for c in CLASHING)).write.parquet(str(tmp_path / "docs"))
    found = OPERATORS[name](spark.read.parquet(str(tmp_path / "docs")))
    assert found.columns[: len(columns)] == columns
    assert sorted(map(tuple, found.select("doc_id", "source", *CLASHING).collect())) == [(i, s, *own) for i, _, s, *own in rows]


def test_mixture_meets_targets(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.mix.size == len(split(r.text)) and r.mix.taken == r.mix.size * len(r.mix.times) <= 3 * r.mix.size
        assert all(0 <= t <= 1 for t in r.mix.times)
        taken[r.source] += r.mix.taken
        target[r.source] = r.mix.target
    longest = max(r.mix.size for r in rows)
    assert len(rows) == docs.count() and all(abs(taken[s] - target[s]) <= longest for s in target)
    assert sum(target.values()) == pytest.approx(sum(r.mix.size for r in rows))
    assert mixing.mix_sources(empty).count() == 0


def test_shards_are_balanced_and_slots_have_no_gaps(spark, tmp_path):
    """Most rows are one text; 30,000 small documents share cells."""
    rows = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot text").otherwise(F.concat(F.lit("text "), "id")).alias("text")
    )
    rows.write.parquet(str(tmp_path / "docs"))
    found = sharding.deal(spark.read.parquet(str(tmp_path / "docs")), 6).select("placement.*")
    shards = found.groupBy("shard").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots"))
    shards = shards.collect()
    assert len(shards) == 6 and all(s.last + 1 == s.n == s.slots for s in shards)
    assert max(s.bytes for s in shards) < 1.01 * min(s.bytes for s in shards)


def test_shards_of_odd_rows(docs, empty):
    assert sharding.deal(docs, 3).count() == docs.count()
    assert sharding.deal(empty, 3).count() == 0


def test_slots_follow_training_time(spark, tmp_path):
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(WORDS, k=draw.randint(5, 60))), f"s{i % 10 // 4}") for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    times = {r.doc_id: sorted(r.mix.times) for r in mixing.mix_sources(docs).collect()}
    corpus_pipeline.mix(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    found = corpus_pipeline.shard(spark, spark.read.parquet(str(tmp_path / "mixed")), "")
    assert found.columns == [*docs.columns, "shard", "slot"]
    read, seen = defaultdict(list), Counter()
    for r in found.orderBy("shard", "slot").collect():
        assert r.slot == len(read[r.shard])
        read[r.shard].append(times[r.doc_id][seen[r.doc_id]])
        seen[r.doc_id] += 1
    assert seen == Counter({i: len(t) for i, t in times.items() if t}) and max(seen.values()) > 1
    assert all(shard == sorted(shard) for shard in read.values())


def test_token_counts_equal_whole_texts(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    more = ["It's 12.5% <|endoftext|>x <|startoftext|>", "a..., b.c Áb ΑΣ.Α İK"]
    rows = docs.select("text").unionByName(docs.sparkSession.createDataFrame([(t,) for t in more], "text string"))
    for r in rows.withColumn("n", tokens.token_count(F.col("text"), "word_bpe_49k.json")).collect():
        assert r.n == len(whole.encode(r.text or "", add_special_tokens=False)), r.text


def test_long_words_are_counted_but_not_remembered():
    counter = tokens._Counter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    long = "ab1" * 5_000
    texts = [f"{long} and\n{long}", long, ""]
    for _ in range(2):
        assert counter.count(texts) == [len(x) for x in counter.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert "and" in counter.known and long not in counter.known


def test_top_k_with_ties_and_odd_vectors(spark):
    draw = random.Random(1)
    rows = [(i, [draw.randint(-2, 2) for _ in range(4)]) for i in range(60)] + [(60, None), (61, [1, None]), (None, [1, 1, 1, 1]), (62, [])]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    found = defaultdict(list)
    for r in topk.top_k(df, F.col("id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.id, r.score))
    good = {i: v for i, v in rows if i is not None and v is not None and None not in v}
    for q in [i for i in good if i % 10 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(good[q], v, strict=False)), i) for i, v in good.items() if i != q)[:5]
        assert found[q] == [(i, -s) for s, i in scores]
    assert topk.top_k(df.limit(0), F.lit(True), 5).count() == 0


def test_personal_data_spans(spark, tmp_path):
    """Addresses and numbers made up for the test."""
    text = "ü 😀 mail a.b@x.example.org, host 10.0.0.300 or 10.0.0.3. card 4111 1111 1111 1111; call +1 (555) 555-0100 now"
    rows = [(1, text), (1, text), (2, None), (3, ""), (4, "7" * 40_000), (5, "a." * 20_000), (6, " 1.2.3.4 ")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    found = personal_data.find_personal_data(spark.read.parquet(str(tmp_path / "docs")))
    got = defaultdict(set)
    for r in found.select("doc_id", "text", personal_data.written(F.col("personal.strict")).alias("spans")).collect():
        spans = [s.split(":") for s in r.spans.split(",") if s]
        got[r.doc_id].add(tuple((kind, r.text[int(a) : int(b)]) for kind, a, b in spans))
    assert got[1] == {(("email", "a.b@x.example.org"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100"))}
    assert got[6] == {(("ip", "1.2.3.4"),)} and got[2] == got[3] == got[4] == got[5] == {()}


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Strict spans by the plain patterns, without looks behind or possessive repeats."""
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]

    def good(kind: int, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(int(d) if i % 2 == 0 else int("0246813579"[int(d)]) for i, d in enumerate(reversed(digits)))
        return [True, all(int(x) < 256 for x in value.split(".")) if kind == 2 else True, 12 <= len(digits) <= 19 and luhn % 10 == 0, 9 <= len(digits) <= 15][kind - 1]

    found = [(m.start(), kind, m.end()) for kind, p in enumerate(patterns, 1) for m in re.finditer(p, text) if good(kind, m[0])]
    return sorted(found)


def test_personal_data_is_learned_from_all_proposals(spark, tmp_path, monkeypatch):
    """Addresses and numbers are made up for the test."""
    texts = [" ".join(f"write to u{i}x{j}@example.org or ask for 030 {2000 + j} 4417," for j in range(500)) for i in range(40)]
    spark.createDataFrame([(text,) for text in texts], "text string").write.parquet(str(tmp_path / "docs"))
    kept, keep = [], personal_data.stored
    monkeypatch.setattr(personal_data, "stored", lambda df, name: kept.append(keep(df, name)) or kept[-1])
    personal_data.find_personal_data(spark.read.parquet(str(tmp_path / "docs")))
    found, looks = kept
    sure, others = (found.where("not strict").where(F.col("sure") == x).count() for x in (True, False))
    assert sure == 20_000 and others >= 20_000
    # Sure ones are learned in two forms.
    assert looks.agg(F.sum("n")).first()[0] == 2 * sure + others
    assert looks.count() < 1_000


def test_personal_data_equals_plain_patterns(spark, tmp_path):
    """Random strings of the characters that matter, and addresses and numbers made up for the test, many in one text."""
    draw = random.Random(12)
    parts = ["a", "b.c", "@", "x.org", ".", "-", " ", "  ", "+", "1", "12", "255", "4111 1111 1111 1111", "+1 (555) 555-0100", "10.0.0.1", "(", ")", "\n", "é", "😀"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(1_500)]
    texts += ["+1    2    3    4    5    6    7    8    9", "host 10.0.0.1, a@b.example; " * 20_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).write.parquet(str(tmp_path / "docs"))
    found = personal_data.find_personal_data(spark.read.parquet(str(tmp_path / "docs")))
    for r in found.select("doc_id", "personal.strict").collect():
        assert [tuple(x) for x in r.strict] == base_spans(texts[r.doc_id]), texts[r.doc_id][:200]


def test_template_lines(spark, tmp_path):
    """Log-like lines made up for the test."""
    names = "ann bob cid dan eve fay gus hal ivy jon kim lea".split()
    rows = [(i, f"Own line {name} of document number {WORDS[i]} only\nUser {name} logged in from host h{i} today\n\nlast") for i, name in enumerate(names)]
    spark.createDataFrame([*rows, (50, None), (51, "")], "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    found = {r.doc_id: r.lined for r in lines.drop_template_lines(spark.read.parquet(str(tmp_path / "docs")), min_docs=10, leading=1, similarity=0.6).collect()}
    assert found[0].n_lines == 4 and "logged in" not in found[0].text
    assert found[50].n_lines == found[51].n_lines == 0 and found[50].text == ""


@pytest.mark.parametrize("n", [100, 800])
def test_template_with_names_at_two_corpus_sizes(spark, tmp_path, n):
    """A notice made up for the test, with two of 20 names; in the larger corpus each name is in 40 documents."""
    names = [f"{a}{b}" for a in ("an", "bo", "ca", "di") for b in ("ra", "se", "ti", "lo", "mu")]
    notice = "This copy was given to {} by order of {} and may not be sold or lent"
    rows = [(i, f"{notice.format(names[i % 20], names[i // 20 % 20])}\nown") for i in range(n)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    found = lines.drop_template_lines(spark.read.parquet(str(tmp_path / "docs"))).select("lined.n_dropped", "lined.text").distinct().collect()
    assert all("This copy" not in r.text for r in found)


def test_rows_of_numbers_are_no_template(spark, tmp_path):
    """Numbers made up for the test; only the line '7 7' is the same in all documents."""
    own = [f"{1900 + i}\n{i}.5 {i}.25 {i}\n{i} 2 3 4 5" for i in range(12)]
    rows = [(i, f"{text}\n7 7") for i, text in enumerate(own)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    found = lines.drop_template_lines(spark.read.parquet(str(tmp_path / "docs"))).collect()
    assert {r.doc_id: r.lined.text for r in found} == dict(enumerate(own))


def test_toxicity_on_held_out_rows():
    """Word lists and texts made up for the test: a toxic text has one of five bad words or stems."""
    draw = random.Random(5)
    made, labels = [], []
    for i in range(1_500):
        w = draw.choices(WORDS, k=60)
        w = [x.translate(str.maketrans("0123456789", "abcdefghij")) + "en" for x in w]
        if i % 5 == 0:
            w[draw.randrange(60)] = draw.choice(["vile", "nasty", "rotten", "grimy" + draw.choice("aeiou"), "foul"])
        made.append(" ".join(w))
        labels.append(int(i % 5 == 0))
    rows, keys = toxicity.signs(pa.array(made[:1_000]))
    model = toxicity.fit(rows, keys, np.array(labels[:1_000]), np.ones(1_000))
    rows, keys = toxicity.signs(pa.array(made[1_000:]), model.keys)
    score = np.bincount(rows, model.weights[np.searchsorted(model.keys, keys)], 500) + model.bias
    assert ((score >= 0).astype(int) == labels[1_000:]).mean() > 0.98


def test_toxicity_from_few_labels():
    """Texts made up for the test: each of 9 toxic ones has one of two bad words, 50 clean ones have none."""
    draw = random.Random(8)
    letters = [x.translate(str.maketrans("0123456789", "abcdefghij")) + "en" for x in WORDS]
    made = [" ".join([*draw.choices(letters, k=40), *([("vile", "nasty")[i % 2]] if i < 9 else [])]) for i in range(59)]
    rows, keys = toxicity.signs(pa.array(made))
    model = toxicity.fit(rows, keys, np.array([1] * 9 + [0] * 50), np.ones(59))
    unseen = [" ".join([*draw.choices(letters, k=40), word]) for word in ("vile", "nasty", "", "")]
    rows, keys = toxicity.signs(pa.array(unseen), model.keys)
    score = np.bincount(rows, model.weights[np.searchsorted(model.keys, keys)], 4) + model.bias
    assert min(score[:2]) > max(score[2:])


def test_no_toxicity_signs_without_known_keys():
    rows, keys = toxicity.signs(pa.array(["SHOUTED WORDS words words", None]), np.zeros(0, np.uint64))
    assert len(rows) == len(keys) == 0
