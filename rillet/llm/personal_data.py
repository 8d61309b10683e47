"""Find and remove personal data by weak supervision, in built-in column functions.

Strict patterns find e-mail and IP addresses, payment cards and phone numbers; those
spans always count. Wider patterns propose further candidates: phone numbers without
a country code, spelled-out e-mail addresses, and access tokens. Labelers look at
every candidate's shape, at a gazetteer of words before it and at the signs around
it, and vote. Expectation-maximisation over the counts of each combination of votes
estimates how reliable each labeler is, and the resulting probabilities train a
logistic span classifier, which decides on the candidates.

Null text is empty text. Positions count code points and ends are exclusive.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone", "secret"]
_LOCAL = "A-Za-z0-9._%+-"
#: Runs are taken possessively and only from their beginning, so a long run is read once.
#: The wide patterns leave out what stands next to a strict match, so spans don't overlap them.
STRICT = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]++\x20?[\[(]at[\])]\x20?[a-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[a-z0-9-]++)++",
    "phone": r"(?<![0-9A-Za-z+.-])(?<![0-9][\x20.)-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z]|[\x20.-][0-9])",
    "secret": r"(?<![A-Za-z0-9_@-])(?=[A-Za-z0-9_-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]++(?!@)",
}
#: Words that announce data of a kind.
GAZETTEER = {
    "email": "mail|contact|write|kontakt|correo|courriel",
    "ip": "ip|host|server|address|serveur|servidor",
    "card": "card|visa|credit|karte|carte|tarjeta",
    "phone": "phone|tel|call|fax|mobile|anruf|appel|llame",
    "secret": "token|key|secret|password|passwd|bearer|credential",
}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Running totals are carried in pieces of this length, which keeps long lists cheap.
_PIECE = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether a string of at most 19 digits has a valid check digit."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(span: Column) -> Column:
    """Whether a strict match holds a possible address, card or phone number."""
    value, digits = span["value"], F.length(_digits(span["value"]))
    return (F.when(span["kind"] == KINDS.index("ip"), value.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"))
            .when(span["kind"] == KINDS.index("card"), F.when(digits.between(14, 19), _passes_luhn(_digits(value))).otherwise(False))
            .when(span["kind"] == KINDS.index("phone"), digits.between(10, 15)).otherwise(True))


def _running_totals(sizes: Column) -> Column:
    """Sum of a list up to and including each entry."""
    def carry(state: Column, size: Column) -> Column:
        total = state["total"] + size
        return F.struct(total.alias("total"), F.array_append(state["done"], total).alias("done"))

    def piece(state: Column, part: Column) -> Column:
        start = F.struct(state["total"].alias("total"), F.array().cast("array<bigint>").alias("done"))
        return F.aggregate(part, start, carry, lambda s: F.struct(
            s["total"].alias("total"), F.array_append(state["done"], s["done"]).alias("done")))

    parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / _PIECE).cast("int")),
                        lambda i: F.slice(sizes, i * _PIECE + 1, _PIECE))
    start = F.struct(F.lit(0).cast("bigint").alias("total"), F.array().cast("array<array<bigint>>").alias("done"))
    return F.when(F.size(sizes) > 0, F.flatten(F.aggregate(parts, start, piece)["done"]))


def _located(texts: DataFrame) -> DataFrame:
    """Add ``matches``: every match of every pattern in ``text``, with its position and the text around it."""
    patterns = [(kind, True, pattern) for kind, pattern in STRICT.items()] + [(kind, False, pattern) for kind, pattern in WIDE.items()]
    patterns = F.array(*(F.struct(F.lit(KINDS.index(kind)).alias("kind"), F.lit(strict).alias("strict"), F.lit(pattern).alias("pattern"))
                         for kind, strict, pattern in patterns))
    texts = texts.withColumns({"digits": F.col("text").rlike("[0-9]"), "signs": F.col("text").rlike(r"(?i)@|[\[(]at[\])]")})
    texts = texts.withColumn("hits", F.transform(patterns, lambda p: F.struct(
        p["kind"].alias("kind"), p["strict"].alias("strict"), p["pattern"].alias("pattern"),
        F.when(F.when(p["kind"] == 0, F.col("signs")).otherwise(F.col("digits")),
               F.regexp_extract_all("text", p["pattern"], F.lit(0))).alias("values"))))
    texts = texts.withColumn("hits", F.transform(F.filter("hits", lambda h: F.size(h["values"]) > 0), lambda h: F.struct(
        h["kind"].alias("kind"), h["strict"].alias("strict"), h["values"].alias("values"),
        F.split("text", h["pattern"], -1).alias("pieces"))))
    texts = texts.withColumn("hits", F.transform("hits", lambda h: F.struct(
        h["kind"].alias("kind"), h["strict"].alias("strict"), h["values"].alias("values"), h["pieces"].alias("pieces"),
        _running_totals(F.zip_with(F.slice(h["pieces"], 1, F.size(h["values"])), h["values"],
                                   lambda p, v: (F.length(p) + F.length(v)).cast("bigint"))).alias("ends"))))
    return texts.withColumn("matches", F.flatten(F.transform("hits", lambda h: F.transform(h["values"], lambda v, i: F.struct(
        h["kind"].alias("kind"), h["strict"].alias("strict"), (F.get(h["ends"], i) - F.length(v)).alias("start"),
        F.get(h["ends"], i).alias("end"), v.alias("value"), F.right(F.get(h["pieces"], i), F.lit(24)).alias("before"),
        F.left(F.get(h["pieces"], i + 1), F.lit(2)).alias("after")))))).drop("digits", "signs", "hits")


#: What a cell's characters say: kind, labelers' votes (1 for, 0 against, 2 none), length in steps of 8.
_CELL = {"kind": "01234", "shape": "01", "announced": "12", "apart": "01", "assigned": "12", "varied": "01", "length": "012345"}
_VOTES = ["shape", "announced", "apart", "assigned", "varied"]


def _judged(span: Column) -> Column:
    """A candidate span with its cell: all that the labelers and the classifier see of it."""
    kind, value, before, after = span["kind"], span["value"], span["before"], span["after"]
    known = (kind != KINDS.index("secret")) | value.rlike(r"\A(?:[0-9a-f]{32,}|(?:ghp|sk|pk|AKIA)[A-Za-z0-9_-]+)\z")
    gazetteer = F.array(*(F.lit(rf"(?i)(?<![A-Za-z])(?:{GAZETTEER[kind]})") for kind in KINDS))
    announced = F.rlike(before, F.get(gazetteer, kind))
    apart = before.rlike(r"(?:\A|[\s\"'(\[<=:,;|])\z") & after.rlike(r"\A(?:[\s\"')\]>,;|.!?]|\z)")
    assigned = before.rlike(r"""[=:]\s?["']?\z""")
    varied = F.size(F.array_distinct(F.split(F.lower(value), ""))) >= 6
    votes = [F.when(known, "1").otherwise("0"), F.when(announced, "1").otherwise("2"), F.when(apart, "1").otherwise("0"),
             F.when(assigned, "1").otherwise("2"), F.when(varied, "1").otherwise("0")]
    length = F.least(F.floor(F.length(value) / 8), F.lit(5)).cast("string")
    return F.struct(span["start"].alias("start"), kind.alias("kind"), span["end"].alias("end"),
                    span["strict"].alias("strict"), F.concat(kind.cast("string"), *votes, length).alias("cell"))


def _candidates(documents: DataFrame) -> DataFrame:
    """Each row as ``row``, its text, and ``spans``: all strict and proposed spans in order."""
    texts = _located(documents.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text")))
    valid = F.filter("matches", lambda s: ~s["strict"] | _valid(s))
    return texts.select("row", "text", F.array_sort(F.transform(valid, _judged)).alias("spans"))


def _reliabilities(cells: list[str], counts: np.ndarray, strict: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a cell's candidates are personal data, by expectation-maximisation over the votes.

    Labelers are taken as independent given the truth. Strict spans are true. A prior
    worth a fifth of all candidates holds that labelers are right four times in five.
    """
    places = [list(_CELL).index(v) for v in _VOTES]
    votes = np.array([[int(cell[i]) for i in places] for cell in cells])
    belief = np.where(strict, 1.0, (votes == 1).sum(1) / np.maximum((votes < 2).sum(1), 1))
    prior = 0.2 * counts.sum() + 1
    for _ in range(rounds):
        log = np.zeros((2, len(cells)))
        for truth, weight in enumerate((counts * (1 - belief), counts * belief)):
            log[truth] = np.log((weight.sum() + prior / 2) / (counts.sum() + prior))
            for labeler in votes.T:
                said = weight[labeler < 2].sum() + prior
                yes = (weight[labeler == 1].sum() + prior * (0.8 if truth else 0.2)) / said
                log[truth] += np.where(labeler == 2, 0, np.log(np.where(labeler == 1, yes, 1 - yes)))
        belief = np.where(strict, 1.0, 1 / (1 + np.exp(np.clip(log[0] - log[1], -35, 35))))
    return belief


def _one_hot(cells: list[str]) -> np.ndarray:
    return np.array([[1.0] + [float(cell[i] == value) for i, values in enumerate(_CELL.values()) for value in values]
                     for cell in cells])


def accepted_cells(documents: DataFrame) -> list[str]:
    """Train the span classifier on all candidates; returns the cells whose spans count.

    Only the number of candidates in each of at most 1,920 cells comes to the driver.
    """
    spans = _candidates(documents).select(F.explode("spans").alias("s"))
    table = spans.groupBy("s.cell", "s.strict").count().orderBy("cell", "strict").collect()
    if not table:
        return []
    cells, counts = [r.cell for r in table], np.array([r["count"] for r in table], float)
    target = _reliabilities(cells, counts, np.array([r.strict for r in table]))
    features, share = _one_hot(cells), counts / counts.sum()
    weights = np.zeros(features.shape[1])
    for _ in range(2000):
        guess = 1 / (1 + np.exp(-np.clip(features @ weights, -35, 35)))
        weights -= features.T @ (share * (guess - target)) + 1e-3 * weights
    every = ["".join(values) for values in product(*_CELL.values())]
    return [cell for cell, margin in zip(every, _one_hot(every) @ weights) if margin >= 0]


def _spans(documents: DataFrame) -> DataFrame:
    accepted = accepted_cells(documents)
    return _candidates(documents).withColumn("spans", F.filter("spans", lambda s: s["strict"] | s["cell"].isin(accepted)))


def without_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data replaced by its kind, as in ``[EMAIL]``.

    Spans that overlap are replaced together, by the kind of the first.
    """
    found = _spans(documents)
    labels = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))

    def replaced(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), (state["end"] + 1).cast("int"), F.greatest(span["start"] - state["end"], F.lit(0)).cast("int"))
        added = F.when(span["start"] >= state["end"], F.array(gap, F.get(labels, span["kind"]))).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"), F.concat(state["parts"], added).alias("parts"))

    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("spans", start, replaced, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(F.col("text"), (s["end"] + 1).cast("int"), F.length("text"))))
    found = found.select("row", F.when(F.size("spans") > 0, clean).otherwise(F.col("row.text")).alias("clean"))
    return found.select(*(F.col("clean").alias("text") if name == "text" else F.col("row")[name].alias(name)
                          for name in documents.columns))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: strict spans counted by kind and digested, and all spans."""
    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    found = _spans(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    found = found.select("row.doc_id", "spans", F.filter("spans", lambda s: s["strict"]).alias("strict"))

    def counted(kind: str) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, STRICT), F.sha2(listed(F.col("strict")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
