"""Finding many phrases in many texts in one pass.

The cost hardly depends on the number of phrases: each phrase is looked up by
one pair of neighbouring words, the one that the fewest texts hold, and only
texts with that pair are searched for the phrase itself. Both tables may be of
any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamecat.session import ensure_checkpoint_dir

WORD_CHARACTER = r"[\p{L}\p{Nd}]"


def _anchors(text: Column) -> Column:
    """Pairs of neighbouring words; for phrases of fewer words, the single words and an empty one as well."""
    words = F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}+"), F.lit(0))
    # A lookup of the next word inside the function would split the whole text again for each word.
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda word, following: F.concat_ws(" ", word, following))
    return F.array_distinct(F.concat(F.array(F.lit("")), words, pairs))


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often each text holds each phrase as whole words: ``id``, ``phrase`` and ``n``, where there is any.

    ``texts`` has a unique ``id`` and a ``text``, ``phrases`` distinct lower-case strings (``phrase``). Case doesn't
    matter, and characters next to a phrase must be neither letters nor digits. Phrases that overlap all count.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    texts = texts.where(F.col("text").isNotNull()).withColumn("text", F.lower("text")).checkpoint()
    held = texts.select("id", F.explode(_anchors(F.col("text"))).alias("anchor"))
    # The longest anchors of a phrase: pairs if it has two words, else its word, else the empty one.
    own = phrases.select("phrase", _anchors(F.col("phrase")).alias("anchors"))
    n_spaces = F.array_max(F.transform("anchors", lambda a: F.when(a == "", -1).otherwise(F.length(a) - F.length(F.replace(a, F.lit(" "))))))
    own = own.withColumn("n_spaces", n_spaces).select("phrase", "n_spaces", F.explode("anchors").alias("anchor"))
    spaces = F.when(F.col("anchor") == "", -1).otherwise(F.length("anchor") - F.length(F.replace("anchor", F.lit(" "))))
    own = own.where(spaces == F.col("n_spaces")).select("phrase", "anchor").checkpoint()

    held = held.join(own.select("anchor").distinct(), "anchor", "left_semi").checkpoint()
    frequency = held.groupBy("anchor").agg(F.count("*").alias("n_texts"))
    rarest = own.join(frequency, "anchor").groupBy("phrase").agg(F.min_by("anchor", F.struct("n_texts", "anchor")).alias("anchor"))
    likely = held.join(rarest, "anchor").select("id", "phrase").join(texts, "id").where(F.contains("text", "phrase"))
    quoted = F.concat(F.lit(r"\Q"), F.replace("phrase", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    whole = F.concat(F.lit(f"(?<!{WORD_CHARACTER})(?="), quoted, F.lit(f"(?!{WORD_CHARACTER}))"))
    return likely.select("id", "phrase", F.regexp_count("text", whole).cast("long").alias("n")).where("n > 0")
