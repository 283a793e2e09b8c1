"""Finding personal data: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find spans in their usual form; those always count. Loose
patterns propose many more, overlapping spans: addresses spelled with "at"
and "dot", numbers with other separators or without a country code.
Gradient-boosted trees judge these by their format and the text before them.
They learn from the proposals themselves: those that hold a strict span are
examples, also with their format altered as people alter it, and the others
are counter-examples. On held-out proposals a threshold is set for each
kind, the lowest that keeps ``precision``; where there is none, nothing is
added.

Positions are code points, ends exclusive. Null and empty texts have no
spans. Repeated rows get the same spans. The trees and thresholds come from
all proposals: those that look the same to the trees are counted, and each
look is learned once, weighted by its count.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamecat.llm.tables import ROW, numbered, stored

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and the looks behind keep matching linear in the text.
_PART = "[A-Za-z0-9-]++"
STRICT = {
    "email": rf"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@{_PART}(?:\.{_PART})++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT = r"(?:\x20?@\x20?|\x20?[(\[]\x20?at\x20?[)\]]\x20?|\x20at\x20)"
_DOT = r"(?:\.|\x20?[(\[]\x20?dot\x20?[)\]]\x20?|\x20dot\x20)"
_STOP = r"(?:\x20?[.,]\x20?|\[\.\])"
_NUMBER = r"(?<![A-Za-z0-9])[+(]?[0-9](?:[\x20()./-]{0,2}+[0-9]){%s}+(?![A-Za-z0-9])"
LOOSE = {
    "email": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++{_AT}{_PART}(?:{_DOT}{_PART})++",
    "ip": rf"(?<![0-9])[0-9]{{1,3}}+(?:{_STOP}[0-9]{{1,3}}+){{3}}",
    "card": _NUMBER % "11,18",
    "phone": _NUMBER % "8,14",
}
_MARK = "\ue000"  # of the private use area; in a text it can only stand for itself
#: What every match of a kind holds, strict or loose.
_SIGNS = {"email": r"@|[(\[\x20]at[)\]\x20]", "ip": r"[0-9](?:\x20?[.,]\x20?|\[\.\])[0-9]", "card": "[0-9][^A-Za-z]{0,3}[0-9]", "phone": r"\+[0-9]|[0-9][^A-Za-z]{0,3}[0-9]"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_PIECES = "array<struct<strict:boolean,kind:string,at:int,length:int,value:string,tail:string>>"
_CONTEXT = "mail|contact|phone|tel|call|fax|mobile|card|visa|credit|host|server|address|client"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: Column, value: Column) -> Column:
    n = F.length(_digits(value))
    return (
        F.when(kind == "ip", value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(kind == "card", F.when(n.between(12, 19), F.call_function("luhn_check", _digits(value))).otherwise(False))
        .when(kind == "phone", n.between(9, 15))
        .otherwise(True)
    )


def _pieces(text: Column, kind: str, strict: bool) -> Column:
    """``text`` cut at its non-overlapping matches from left to right: every second piece is a match, and has a ``value``."""
    pattern = (STRICT if strict else LOOSE)[kind]
    marked = F.regexp_replace(text, F.lit(f"({pattern})"), F.lit(f"{_MARK}$1{_MARK}"))

    def piece(part: Column, at: Column) -> Column:
        value = F.when(at % 2 == 1, part)
        return F.struct(
            F.lit(strict).alias("strict"), F.lit(kind).alias("kind"), at.alias("at"), F.length(part).alias("length"),
            value.alias("value"), F.right(part, F.lit(24)).alias("tail"),
        )

    # A text without the sign that all matches have isn't searched.
    return F.when(text.rlike(_SIGNS[kind]), F.transform(F.split(marked, _MARK, -1), piece)).otherwise(F.array().cast(_PIECES))


def spans(texts: DataFrame) -> DataFrame:
    """Strict and proposed spans of all texts (``ROW``, ``text``), a row each.

    ``held`` says whether a strict span overlaps, ``sure`` whether one of the same kind does. The work grows with
    the number of spans, also if one text has very many.
    """
    pieces = F.concat(*(_pieces(F.col("text"), kind, strict) for kind in KINDS for strict in (True, False)))
    cut = texts.select(ROW, F.explode(pieces).alias("piece")).select(ROW, "piece.*").repartition(ROW)
    in_order = Window.partitionBy(ROW, "strict", "kind").orderBy("at")
    end = F.sum("length").over(in_order).cast("int")
    found = cut.select("*", end.alias("end"), F.lag("tail").over(in_order).alias("before")).where("value is not null")
    found = found.where(~F.col("strict") | _valid(F.col("kind"), F.col("value"))).withColumn("start", F.col("end") - F.col("length"))

    # Of the strict spans that begin before a proposal ends, the one that ends last tells whether any overlaps.
    by_place = Window.partitionBy(ROW).orderBy(F.when(F.col("strict"), F.col("start")).otherwise(F.col("end")), "strict")
    by_place = by_place.rowsBetween(Window.unboundedPreceding, 0)
    last = {kind: F.coalesce(F.max(F.when(F.col("strict") & (F.col("kind") == kind), F.col("end"))).over(by_place), F.lit(0)) for kind in KINDS}
    found = found.withColumns({f"last_{kind}": end for kind, end in last.items()})
    own = F.coalesce(*(F.when(F.col("kind") == kind, F.col(f"last_{kind}")) for kind in KINDS))
    held = F.greatest(*(f"last_{kind}" for kind in KINDS)) > F.col("start")
    return found.select(ROW, "strict", "kind", "start", "end", "value", "before", held.alias("held"), (own > F.col("start")).alias("sure"))


def _features(kind: Column, value: Column, before: Column) -> dict[str, Column]:
    def count(pattern: str) -> Column:
        return F.length(value) - F.length(F.regexp_replace(value, pattern, ""))

    digits = _digits(value)
    flags = {f"is_{k}": kind == k for k in KINDS} | {
        "checksum": F.when(F.length(digits) > 1, F.call_function("luhn_check", digits)),
        "bytes": F.regexp_replace(value, r"[\[\],\x20]", "").rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "grouped": value.rlike(r"[0-9]{3}[^0-9]+[0-9]{3}[^0-9]+[0-9]{4}$"),
        "named": F.lower(before).rlike(_CONTEXT),
        "assigned": before.rlike(r"[=:\"']\s*$"),
        "joined": before.rlike(r"\S$"),
    }
    counts = {"digits": "[0-9]", "letters": "[A-Za-z]", "spaces": " ", "dots": r"\.", "dashes": "-", "brackets": r"[()\[\]]", "slashes": "/"}
    out = {name: F.coalesce(flag.cast("double"), F.lit(0.0)) for name, flag in flags.items()}
    return out | {name: count(pattern).cast("double") for name, pattern in counts.items()}


def _altered(kind: Column, value: Column) -> Column:
    """``value`` as people write it to avoid being found, or in another country's habit."""
    return (
        F.when(kind == "email", F.regexp_replace(F.replace(value, F.lit("@"), F.lit(" (at) ")), r"\.(?=[^.]*$)", " dot "))
        .when(kind == "ip", F.replace(value, F.lit("."), F.lit("[.]")))
        .when(kind == "card", F.regexp_replace(_digits(value), r"([0-9]{4})(?=[0-9])", "$1."))
        .otherwise(F.ltrim(value, F.lit("+")))
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumns(_features(F.col("kind"), F.col("value"), F.col("before")))


def _accepted(proposals: DataFrame, precision: float, seed: int = 5) -> DataFrame | None:
    """Proposals without a strict span that the trees accept; None if there is nothing to learn from."""
    forms = F.when(F.col("sure"), F.array("value", _altered(F.col("kind"), F.col("value")))).otherwise(F.array("value"))
    examples = proposals.withColumn("value", F.explode(forms)).withColumn("held_out", F.pmod(F.xxhash64("start", ROW), F.lit(3)) == 0)
    names = list(_features(F.lit(""), F.lit(""), F.lit("")))
    looks = _with_features(examples).groupBy(F.col("sure").cast("double").alias("label"), "kind", "held_out", *names)
    looks = stored(looks.agg(F.count("*").cast("double").alias("n")), "personal-data")
    training = looks.where("not held_out")
    if training.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=seed, weightCol="n")
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), trees]).fit(training)
    chance = vector_to_array(F.col("probability"))[1]

    bins = model.transform(looks.where("held_out")).groupBy("kind", F.floor(chance * 50).alias("bin"))
    bins = bins.agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n"))
    least = dict.fromkeys(KINDS, 2.0)
    totals = dict.fromkeys(KINDS, (0.0, 0))
    for x in sorted(bins.collect(), key=lambda x: -x["bin"]):
        right, n = totals[x["kind"]]
        totals[x["kind"]] = right, n = right + x["right"], n + x["n"]
        if x["bin"] >= 25 and right >= precision * n:
            least[x["kind"]] = x["bin"] / 50
    threshold = F.element_at(F.create_map(*(F.lit(x) for pair in least.items() for x in pair)), F.col("kind"))
    return model.transform(_with_features(proposals.where(~F.col("sure")))).where(chance >= threshold)


def find_personal_data(docs: DataFrame, text_col: str = "text", precision: float = 0.98, into: str = "personal") -> DataFrame:
    """Add ``into``: strict and added spans, each an array of (start, kind number from 1, end), in order."""
    keyed = numbered(docs)
    text = F.coalesce(F.col(text_col), F.lit(""))
    text = F.when(text.contains(_MARK), F.translate(text, _MARK, "?")).otherwise(text)
    found = stored(spans(keyed.select(ROW, text.alias("text"))), "personal-data")
    kinds = F.array(*map(F.lit, KINDS))

    def listed(rows: DataFrame, name: str) -> DataFrame:
        span = F.struct("start", F.array_position(kinds, F.col("kind")).alias("kind"), "end")
        return rows.groupBy(F.col(ROW).alias(f"__{name}_of")).agg(F.array_sort(F.collect_list(span)).alias(f"__{name}"))

    strict = listed(found.where("strict"), "strict")
    none = F.array().cast(strict.schema["__strict"].dataType)
    out = keyed.drop(into).join(strict, F.col(ROW) == F.col("__strict_of"), "left")
    accepted = _accepted(found.where("not strict"), precision)
    if accepted is None:
        out = out.withColumns({"__added": none, "__added_of": F.lit(None)})
    else:
        # A span that a strict one of another kind covers in part is already redacted.
        out = out.join(listed(accepted.where("not held"), "added"), F.col(ROW) == F.col("__added_of"), "left")
    both = F.struct(*(F.coalesce(f"__{name}", none).alias(name) for name in ("strict", "added")))
    return out.withColumn(into, both).drop(ROW, "__strict", "__strict_of", "__added", "__added_of")


def written(spans: Column) -> Column:
    """``kind:start:end`` of all spans, separated by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    each = F.transform(spans, lambda x: F.concat_ws(":", F.element_at(kinds, x["kind"].cast("int")), x["start"], x["end"]))
    return F.array_join(each, ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)
    strict, every = F.col("personal.strict"), F.array_sort(F.concat("personal.strict", "personal.added"))
    found_kinds = F.transform(strict, lambda x: F.element_at(F.array(*map(F.lit, KINDS)), x["kind"].cast("int")))
    counts = [(F.size(found_kinds) - F.size(F.array_remove(found_kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(strict), 256).alias("base_sha256"), written(every).alias("spans"))
