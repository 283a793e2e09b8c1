"""Toxic documents, learned by weak supervision.

Many weak voters mark documents: lexicons of words and word stems, drawn from
labelled documents, and patterns such as shouted or repeated words. A
generative model of the votes estimates how often each voter fires on toxic
and on clean documents, takes the given labels as one more, trusted voter, and
gives voters that err together less say. Its posterior labels train a linear
classifier over words, stems and patterns, which scores every document.

The model is fitted on at most ``rows_per_label`` labelled documents of each
kind, chosen by a hash of their id; scoring reads whole texts. Null and empty
texts get the score of a text without any sign. Labels that are null or
neither 0 nor 1 are not used. If either kind of label is missing, every score
is 0. Repeated rows get the same score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.llm.words import LETTERS, LOWER, by_bytes, span_hashes, split

STEM_BYTES = (4, 5, 6, 8)
VOTERS = 24
VOCABULARY = 8_000
#: Signs are ranked by how clearly they differ between the labels; the model weighs one for so many labelled documents.
LABELS_PER_SIGN = 3
#: Signs beside words, at keys that stand for themselves: shares of shouted words, and of words repeated at once.
PATTERNS = ((0.02, 0.1, 0.4), (0.02, 0.1, 0.4))


class Model(NamedTuple):
    """Weights of signs, sorted by key."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float


def signs(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, key) pairs of the signs in each text; with ``known``, of those keys only."""
    if known is not None and not len(known):
        return np.zeros(0, int), known
    words = split(texts, lower=True, letters=LETTERS)
    counts = np.diff(words.first)
    owner = np.repeat(np.arange(len(texts)), counts)
    folded = LOWER[words.data]
    pairs = []
    maybe = np.zeros(1 << 16, bool)
    if known is not None:
        maybe[known & np.uint64(0xFFFF)] = True
    for length in (None, *STEM_BYTES):
        at = np.arange(len(owner)) if length is None else np.flatnonzero(words.ends - words.starts > length)
        ends = words.ends[at] if length is None else words.starts[at] + length
        keys = words.hashes if length is None else span_hashes(folded, words.starts[at], ends)
        if known is not None:
            some = maybe[keys & np.uint64(0xFFFF)]
            keys, at = keys[some], at[some]
        pairs.append((owner[at], keys))
    capital = folded != words.data
    shouted = np.zeros(len(owner), bool)
    long = np.flatnonzero(words.ends - words.starts > 1)
    shouted[long] = capital[words.starts[long]] & capital[words.ends[long] - 1]
    again = np.zeros(len(owner), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    for kind, marks in enumerate((shouted, again)):
        share = np.bincount(owner, marks, len(texts)) / np.maximum(counts, 1)
        for step, least in enumerate(PATTERNS[kind]):
            rows = np.flatnonzero(share >= least)
            pairs.append((rows, np.full(len(rows), 10 * kind + step, np.uint64)))
    rows, keys = (np.concatenate([x[k] for x in pairs]) for k in (0, 1))
    if known is not None:
        kept = known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
        rows, keys = rows[kept], keys[kept]
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])
    return rows[new], keys[new]


def posterior_labels(votes: np.ndarray, labels: np.ndarray, trust: float = 0.97, rounds: int = 20) -> np.ndarray:
    """Chance that each row is positive, from 0/1 ``votes`` (row, voter) and ``labels`` that are right as often as ``trust``.

    Expectation-maximisation over each voter's rates of firing for either class; a voter that doesn't fire
    abstains. What two voters share beyond the class counts once: each one's evidence is divided by its excess
    correlation with the others.
    """
    votes = votes.astype(float)
    given = np.log(trust / (1 - trust)) * (2 * labels - 1)
    positive = np.where(labels == 1, trust, 1 - trust)
    for _ in range(rounds):
        rates, spread = [], np.zeros(votes.shape[1])
        for weight in (positive, 1 - positive):
            rate = (weight @ votes + 0.5) / (weight.sum() + 1)
            apart = (votes - rate) / np.sqrt(rate * (1 - rate))
            together = (apart * weight[:, None]).T @ apart / weight.sum()
            np.fill_diagonal(together, 0)
            spread += np.clip(together, 0, None).sum(axis=1) / 2
            rates.append(rate)
        evidence = votes @ (np.log(rates[0] / rates[1]) / (1 + spread)) + given
        positive = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    return positive


def _fit_linear(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, importance: np.ndarray, width: int) -> tuple[np.ndarray, float]:
    """Logistic regression on 0/1 features by accelerated gradient steps, scaled for each weight.

    The fewer rows there are, the more large weights cost.
    """
    weights, bias = np.zeros(width), 0.0
    speed, bias_speed = np.zeros(width), 0.0
    importance = importance / importance.sum()
    scale = np.bincount(columns, importance[rows], width) * 4 + 1e-3
    for _ in range(1_000):
        score = np.bincount(rows, weights[columns], len(target)) + bias
        error = importance * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target)
        slope = np.bincount(columns, error[rows], width) + 0.06 / len(target) * weights
        speed, bias_speed = 0.9 * speed - 0.1 * slope / scale, 0.9 * bias_speed - 0.1 * error.sum()
        weights, bias = weights + speed, bias + bias_speed
    return weights, float(bias)


def fit(rows: np.ndarray, keys: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> Model:
    """Model from the signs (``rows``, ``keys``) and labels of sampled documents."""
    found, columns = np.unique(keys, return_inverse=True)
    toxic, clean = labels.sum(), len(labels) - labels.sum()
    if not toxic or not clean:
        return Model(np.zeros(1, np.uint64), np.zeros(1), -np.inf)
    hits = np.bincount(columns, labels[rows], len(found))
    misses = np.bincount(columns, 1 - labels[rows], len(found))
    share, other = (hits + 0.5) / (toxic + 1), (misses + 0.5) / (clean + 1)
    pooled = (hits + misses + 1) / (len(labels) + 2)
    clear = (share - other) / np.sqrt(pooled * (1 - pooled) * (1 / toxic + 1 / clean))
    width = min(VOCABULARY, -(-len(labels) // LABELS_PER_SIGN))
    best = np.sort(np.argsort(-np.abs(clear), kind="stable")[:width])

    # Lexicons: the clearest signs of toxic texts, dealt out so that each voter has strong and weak ones.
    telling = [i for i in best[np.argsort(-clear[best], kind="stable")][: 20 * VOTERS] if share[i] > 4 * other[i]]
    votes = np.zeros((len(labels), VOTERS), bool)
    voter = np.full(len(found), -1)
    voter[telling] = np.arange(len(telling)) % VOTERS
    marked = voter[columns] >= 0
    votes[rows[marked], voter[columns[marked]]] = True
    target = posterior_labels(votes[:, votes.any(axis=0)], labels)

    place = np.full(len(found), -1)
    place[best] = np.arange(len(best))
    used = place[columns] >= 0
    weights, bias = _fit_linear(rows[used], place[columns[used]], target, importance, len(best))
    return Model(found[best], weights, bias)


def toxicity_model(
    docs: DataFrame, labels: DataFrame, rows_per_label: int = 3_000, text_col: str = "text", id_col: str = "doc_id", label_col: str = "toxic"
) -> Model:
    """Fit on documents that ``labels`` (``id_col``, ``label_col``) marks as toxic (1) or clean (0)."""
    labels = labels.select(F.col(id_col).alias("__id"), F.col(label_col).alias("label")).where("label in (0, 1) and __id is not null")
    counts = {x["label"]: x["count"] for x in labels.groupBy("label").count().collect()}
    chosen = [labels.where(F.col("label") == k).orderBy(F.xxhash64("__id"), "__id").limit(rows_per_label) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "__id")

    def collect_signs(texts: pa.Array) -> pa.Array:
        out = []
        for text in range(len(texts)):
            out.append(signs(texts[text : text + 1])[1].tobytes())
        return pa.array(out, pa.binary())

    found = sample.select("__id", "label", F.arrow_udf(collect_signs, "binary")(F.col("text")).alias("keys")).toArrow()
    found = found.sort_by("__id")
    each = [np.frombuffer(x.as_py(), np.uint64) for x in found["keys"]]
    marks = found["label"].to_numpy().astype(int)
    importance = np.array([counts.get(k, 0) / max((marks == k).sum(), 1) for k in (0, 1)])[marks]
    rows = np.repeat(np.arange(len(each)), [len(x) for x in each])
    return fit(rows, np.concatenate([np.zeros(0, np.uint64), *each]), marks, importance)


def toxicity(text: Column, model: Model) -> Column:
    """Score of ``text`` from 0 to 1."""

    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for start, end in by_bytes(texts):
            rows, keys = signs(texts[start:end], model.keys)
            weights = model.weights[np.searchsorted(model.keys, keys)]
            out.append(np.bincount(rows, weights, end - start) + model.bias)
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(out), -700, 700))))

    return F.arrow_udf(score, "double")(text)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), toxicity_model(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
