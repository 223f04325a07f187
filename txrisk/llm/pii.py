r"""Personal data in texts: patterns propose, checksums confirm, context scores.

``KINDS`` lists the proposing patterns.  They are written so that a match
never needs a second look at the characters before it (possessive
quantifiers, and a start only where a run of characters starts or the last
match ended), which keeps the work linear in the text's length.

A proposed span counts as soon as its checks hold:

* ``ip``: four parts of at most 255; ``card``: 14 to 19 digits with a valid
  Luhn checksum; ``phone``: 10 to 15 digits; ``email``: no further check;
* ``iban``: ISO 13616 checksum (remainder 1 modulo 97);
* ``local_phone`` and ``national_id`` have no checksum and start with a low
  score, which only a word like "call" or "ssn" nearby lifts to the threshold.

Every span's score starts at its kind's base and rises when one of the kind's
context words stands within ``CONTEXT`` characters before it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.tables import read_documents

CONTEXT = 40
THRESHOLD = 0.5
CONTEXT_BONUS = 0.3


class Kind(NamedTuple):
    name: str
    pattern: str
    base: float
    words: str


KINDS = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.7,
        "mail|contact|write",
    ),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", 0.6, "ip|host|address|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.6, "card|visa|credit|debit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|tel|call|mobile|fax"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", 0.6, "iban|account|konto"),
    Kind("local_phone", r"(?<![0-9+(-])\(?[0-9]{3}\)?[\x20-][0-9]{3}-[0-9]{4}(?![0-9-])", 0.3, "phone|tel|call|mobile|fax"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, "ssn|social security|national id"),
]
BASE_KINDS = ["email", "ip", "card", "phone"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Luhn checksum: every second digit from the right counts double, by digit sum."""
    backwards = F.reverse(digits)
    doubled = F.translate(backwards, "0123456789", "0246813579")
    places = F.sequence(F.lit(1), F.length(digits))
    digit = lambda i: F.when(i % 2 == 0, F.substring(doubled, i, F.lit(1))).otherwise(F.substring(backwards, i, F.lit(1)))
    return F.aggregate(places, F.lit(0), lambda total, i: total + digit(i).cast("int")) % 10 == 0


def iban_valid(value: Column) -> Column:
    """ISO 7064 modulo 97 over the account number with its first four characters last."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    letter = lambda c: F.ascii(c) - F.when(c < "A", ord("0")).otherwise(ord("A") - 10)
    rest = F.aggregate(
        F.split(turned, ""),
        F.lit(0),
        lambda rest, c: (rest * F.when(c < "A", 10).otherwise(100) + letter(c)) % 97,
    )
    return F.length(plain).between(15, 34) & (rest == 1)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(14, 19), luhn_valid(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    if kind == "iban":
        return iban_valid(value)
    return F.lit(True)


def _located(text: Column, kind: Kind, rank: int) -> Column:
    """All matches of one kind as an array of structs with code-point offsets.

    The text between matches and the matches themselves alternate, so adding
    up their lengths gives every start.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    start = lambda at, pair: at["end"] + pair["gap"]
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>")
    walked = F.aggregate(
        F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("value")),
        F.struct(F.lit(0).alias("end"), empty.alias("spans")),
        lambda at, pair: F.struct(
            (start(at, pair) + F.length(pair["value"])).alias("end"),
            F.concat(
                at["spans"],
                F.array(
                    F.struct(
                        start(at, pair).alias("start"),
                        F.lit(rank).alias("rank"),
                        (start(at, pair) + F.length(pair["value"])).alias("end"),
                        pair["value"].alias("value"),
                    )
                ),
            ).alias("spans"),
        ),
    )
    return F.when(text.rlike(kind.pattern), walked["spans"]).otherwise(empty)


def _scored(text: Column, spans: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind with their score."""
    def nearby(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT, F.lit(0))
        return F.lower(F.substring(text, first + 1, span["start"] - first))

    def score(span: Column) -> Column:
        return F.lit(kind.base) + F.when(nearby(span).rlike(rf"\b(?:{kind.words})"), CONTEXT_BONUS).otherwise(0.0)

    confirmed = F.filter(spans, lambda span: _valid(kind.name, span["value"]))
    scored = F.transform(
        confirmed,
        lambda span: F.struct(span["start"].alias("start"), span["rank"].alias("rank"), span["end"].alias("end"), score(span).alias("score")),
    )
    return F.filter(scored, lambda span: span["score"] >= THRESHOLD)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: an array of (start, rank, end, score) by start.

    ``rank`` is the kind's place in ``KINDS``; offsets count code points and
    ``end`` is exclusive.  A null or empty text has no spans.  A column of
    ``docs`` called ``personal_data`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "personal_data"]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    located = docs.select(
        F.struct(*kept).alias("row"),
        body.alias("body"),
        *[_located(body, kind, rank).alias(kind.name) for rank, kind in enumerate(KINDS)],
    )
    scored = F.concat(*[_scored(F.col("body"), F.col(kind.name), kind) for kind in KINDS])
    return located.select("row.*", F.array_sort(scored).alias("personal_data"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    line = lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, line), ",")


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, all spans, and a digest of the common kinds."""
    found = find_personal_data(read_documents(spark, data_dir).select("doc_id", "text"))
    spans = F.col("personal_data")
    count = lambda rank: F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")
    counts = [count(rank).alias(f"n_{name}") for rank, name in enumerate(BASE_KINDS)]
    base = F.filter(spans, lambda s: s["rank"] < len(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))
