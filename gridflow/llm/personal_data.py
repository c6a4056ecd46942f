"""Finding personal data in text with Spark's own functions alone.

Each kind of data has a pattern that proposes spans, a check that confirms them, such as the
Luhn sum of card numbers or the remainder of bank accounts by 97, and words that make it more
likely when they stand nearby. E-mail addresses, internet addresses, cards and international
phone numbers count whenever they are confirmed. Bank accounts, local phone numbers and social
security numbers also need a score of ``least`` or more, which takes a checksum or such a word.

Patterns start at the edge of a run of characters and never give back what they took, so the
work grows with a text's length, however long its runs of digits or letters are.

Spans are code-point offsets, end exclusive, ordered by kind as in ``RULES`` and then by start.
A null text has none. Repeated rows each keep their result; further columns are ignored. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _luhn(span: Column) -> Column:
    return F.call_function("luhn_check", _digits(span))


def _remainder_97(span: Column) -> Column:
    """Whether the account number, its first four characters moved to the end and letters as 10-35, leaves 1."""
    plain = F.translate(span, " ", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))

    def add(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substr(moved, place, F.lit(1)))
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


@dataclass(frozen=True)
class Rule:
    """One kind of personal data. ``near`` are words that raise a span's score."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    near: str
    needs_score: bool = False


RULES = [
    Rule("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda s: F.lit(True), 0.8, "e-?mail|contact|kontakt|correo|courriel|write to"),
    Rule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda s: s.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.5, r"\bip\b|server|host|address|adresse|login"),
    Rule("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
         _luhn, 0.7, "card|karte|carte|tarjeta|visa|credit|payment"),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda s: F.length(_digits(s)).between(9, 15), 0.7, "phone|call|tel|fax|mobil|llama|appel"),
    Rule("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
         _remainder_97, 0.8, "iban|account|konto|compte|cuenta|bank", True),
    Rule("local_phone", r"(?<![\w+().-])(?<![0-9)]\x20)\(?[0-9]{3,5}\)?[\x20/.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![\w-])(?![.\x20][0-9])",
         lambda s: F.length(_digits(s)).between(9, 12), 0.3, r"phone|\bcall\b|\btel\b|\bfax\b|mobile|telefon|téléphone|teléfono", True),
    Rule("social_security", r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
         lambda s: F.lit(True), 0.3, r"\bssn\b|social security", True),
]
#: Words that speak against real data nearby.
DOUBT = r"\b(?:example|sample|dummy|placeholder|version)\b"
#: Characters before and after a span that are searched for such words.
NEARBY = 40


def running_totals(values: Column) -> Column:
    """The sum of each value of an array and all before it.

    An array grows by copying, so the sums are made in blocks of a thousand. ``values`` should
    be a plain column, because it is read once a block.
    """
    add = lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n))
    sums = lambda part: F.aggregate(part, F.array(F.lit(0).cast("long")), add)
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / 1000).cast("int")),
                         lambda block: sums(F.slice(values, block * 1000 + 1, 1000)))
    before = F.slice(sums(F.transform(blocks, lambda block: F.element_at(block, -1))), 1, F.size(blocks))
    return F.flatten(F.zip_with(blocks, before, lambda block, start: F.transform(F.slice(block, 2, 1000), lambda n: n + start)))


def personal_spans(docs: DataFrame, least: float = 0.6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, spans``: each text's spans as structs of kind, start, end and score (0 to 1)."""
    kinds = [rule.kind for rule in RULES]
    found = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).select(
        F.col(id_col), "text", *[F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)).alias(rule.kind) for rule in RULES])
    # What stands between the spans gives both their places and their surroundings.
    gaps = found.select(F.col(id_col), *kinds, *[
        F.when(F.size(rule.kind) > 0, F.split("text", rule.pattern, -1)).otherwise(F.array().cast("array<string>")).alias(f"{rule.kind}_gaps")
        for rule in RULES])
    steps = gaps.select("*", *[
        F.zip_with(kind, F.slice(f"{kind}_gaps", 1, F.size(kind)), lambda s, gap: (F.length(s) + F.length(gap)).cast("long")).alias(f"{kind}_steps")
        for kind in kinds])
    ends = steps.select(F.col(id_col), *[
        F.arrays_zip(F.col(kind).alias("span"), F.col(f"{kind}_gaps").alias("before"),
                     F.slice(f"{kind}_gaps", 2, F.size(kind) + 1).alias("after"), running_totals(F.col(f"{kind}_steps")).alias("end")).alias(kind)
        for kind in kinds])

    def spans(rule: Rule) -> Column:
        confirmed = F.filter(rule.kind, lambda s: s["span"].isNotNull() & rule.confirm(s["span"]))

        def scored(s: Column) -> Column:
            around = F.lower(F.concat(F.right(s["before"], F.lit(NEARBY)), F.lit(" "), F.left(s["after"], F.lit(NEARBY))))
            score = F.lit(rule.score) + F.when(around.rlike(rule.near), 0.3).otherwise(0.0) - F.when(around.rlike(DOUBT), 0.3).otherwise(0.0)
            return F.struct(F.lit(rule.kind).alias("kind"), (s["end"] - F.length(s["span"])).alias("start"), s["end"].alias("end"),
                            F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.round(score, 2))).alias("score"))

        found = F.transform(confirmed, scored)
        return F.filter(found, lambda s: s["score"] >= least) if rule.needs_score else found

    return ends.select(F.col(id_col), F.concat(*[spans(rule) for rule in RULES]).alias("spans"))
