"""Token counts of whole texts.

Texts are encoded in Arrow batches that return lengths only. Work inside a
batch is cut into slices of equal bytes. Where the tokenizer drops white
space, no token spans a space or a line feed, so texts are split there and
each distinct word is encoded once per worker; a long text is then no more
than its words. Other tokenizers encode every text in one piece.

Null and empty texts have 0 tokens. Rows stay as they are: repeated rows and
null ids included.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.llm.words import by_bytes

REMEMBERED_WORDS = 400_000
#: Longer words are encoded each time, so that texts without spaces don't fill the memory.
REMEMBERED_LETTERS = 40


class _Counter:
    """Token counts under one tokenizer, with the counts of recent words at hand."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {"": 0}
        self.by_word = self._lengths(["a \n b", " a", "b\n"]) == [2, 1, 1]
        self.marks = dict(zip(".,", self._lengths([".", ","]), strict=True))
        self.plain = self._stands_alone("Ab.") and self._stands_alone("Ab,")

    def _lengths(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _stands_alone(self, word: str) -> bool:
        """Whether letters go to the model in lower case, apart from the mark that follows them."""
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normal is None or split is None:
            return False
        return [x for x, _ in split.pre_tokenize_str(normal.normalize_str(word))] == [word[:-1].lower(), word[-1]]

    def _learn(self, words: list[str]) -> None:
        rest = []
        for word in words:
            letters = word[:-1] if word[-1] in self.marks else word
            if self.plain and letters.isascii() and letters.isalpha():
                # What the tokenizer does with such a word, without the cost of an encoding for each.
                self.known[word] = len(self.tokenizer.model.tokenize(letters.lower())) + (self.marks[word[-1]] if letters != word else 0)
            else:
                rest.append(word)
        self.known.update(zip(rest, self._lengths(rest), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return self._lengths(texts)
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known = {"": 0}
            new = list(set().union(*split) - {""})
        for at in range(0, len(new), 10_000):
            self._learn(new[at : at + 10_000])
        counts = [sum(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > REMEMBERED_LETTERS:
                del self.known[word]
        return counts


@lru_cache(maxsize=2)
def _counter(path: str) -> _Counter:
    return _Counter(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of ``text`` under the tokenizer file ``tokenizer`` (tokenizers JSON).

    A relative path is looked up in the folder that ``TOKENIZER_DIR`` names on the executors.
    """

    def lengths(texts: pa.Array) -> pa.Array:
        counter = _counter(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))
        texts = texts.fill_null("")
        out: list[int] = []
        for start, end in by_bytes(texts):
            out += counter.count(texts[start:end].to_pylist())
        return pa.array(out, pa.int64())

    return F.arrow_udf(lengths, "long")(text)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json", limit: int = 2048
) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
