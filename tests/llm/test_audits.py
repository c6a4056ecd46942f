"""Audits of whole corpora and personal data, against SQL and plain versions. All texts, names and numbers are made up."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from gridflow.llm import filter_audit, personal_data, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, id string, part long, hash long, bits long"


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents of several sources with copies, and rows with nulls."""
    rng = random.Random(8)
    word = lambda: rng.choice(["alpha", "Béta", "ga-mma", "DELTA", "eps", "zéta", "C&A", "x1"]) + rng.choice(["", "", "s", "ing", " $"])
    texts = [" ".join(word() for _ in range(rng.choice([3, 60, 250]))) for _ in range(90)]
    texts += [" ".join(f"w{rng.randrange(900)}" for _ in range(300)) for _ in range(20)]
    texts += rng.choices(texts, k=60) + ["", None, "  \n", "one"]
    rows = [(i, text, rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "b", "c", None]), "clash", 1, 1, 1)
            for i, text in enumerate(rng.sample(texts, len(texts)))]
    rows.append((500, None, "xx", "without words", "clash", 1, 1, 1))
    rows.append((501, "", "xx", "nor here", "clash", 1, 1, 1))
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 0, 1])) for i in range(0, 170, 2)] + [(999, 1, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def _agrees(frame, sql, docs, labels):
    con = duckdb.connect()
    con.register("documents", docs.toArrow())
    con.register("labels", labels.toArrow())
    expected = con.sql(f"SELECT {', '.join(frame.columns)} FROM ({sql})").fetchall()
    assert sorted(tuple(r) for r in frame.collect()) == sorted(expected)
    return expected


def test_every_order_of_filters_is_accounted_for(corpus, monkeypatch):
    monkeypatch.setattr(filter_audit, "COPIES_AT_ONCE", 1)
    docs, labels = corpus
    counts = filter_audit.failure_counts(docs, labels)
    rows = _agrees(filter_audit.filter_interactions(counts), filter_audit.FILTER_INTERACTIONS_SQL, docs, labels)
    assert len(rows) == 600 * 6
    none = filter_audit.failure_counts(docs.limit(0), labels)
    assert filter_audit.filter_interactions(none).count() == 0


def test_rows_of_one_document_count_once(spark):
    docs = spark.createDataFrame([(1, "a b", "s"), (1, "a b", "s"), (2, "a b", "s"), (None, "a b", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert sorted(tuple(r) for r in filter_audit.failure_counts(docs, labels).collect()) == [("s", 1, 1, 0, 0), ("s", 17, 1, 0, 0)]


@pytest.mark.parametrize("counts, at_once", [(1 << 21, 256), (8, 2)])
def test_sources_differ_by_their_terms(corpus, monkeypatch, counts, at_once):
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", counts)
    monkeypatch.setattr(source_divergence, "SOURCES_AT_ONCE", at_once)
    docs, labels = corpus
    rows = _agrees(source_divergence.source_divergence(docs), source_divergence.SOURCE_DIVERGENCE_SQL, docs, labels)
    assert {r[2] for r in rows} == {"pair", "term"}
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_terms_are_passed_on_in_parts(monkeypatch):
    monkeypatch.setattr(source_divergence, "REMEMBERED", 2)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 3, "source": ["a", "b", "a"], "text": ["One two ONE", "two é-b", "one c d e"]})
    parts = [part.to_pylist() for part in source_divergence._count_terms(iter([batch]))]
    found = Counter()
    for row in sum(parts, []):
        found[row["source"], row["term"]] += complex(row["n"], row["docs"])
    assert found == {("a", "one"): 3 + 2j, ("a", "two"): 1 + 1j, ("b", "two"): 1 + 1j, ("b", "é"): 1 + 1j, ("b", "b"): 1 + 1j,
                     ("a", "c"): 1 + 1j, ("a", "d"): 1 + 1j, ("a", "e"): 1 + 1j}
    assert len([part for part in parts if part]) > 2


def test_shares_are_exact():
    for size in (7, 10**9 + 7, 8 * 10**15):
        counts = np.array([0, 1, size // 3, size - 5])
        assert source_divergence.shares(counts, size, 5).tolist() == [1 + 10**9 * (int(c) + 5) // size for c in counts]


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def _digits(text):
    return re.sub("[^0-9]", "", text)


#: Each kind as a plain pattern over the whole text and a check of its matches.
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(part) <= 255 for part in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(_digits(s)) <= 19 and _luhn(_digits(s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(_digits(s)) <= 15),
}


def test_confirmed_spans_equal_a_plain_search(spark):
    rng = random.Random(4)
    bits = ["a.b%c@d-e.fg", "@", "x@y", "..", ".", "1.2.3.4", "256.1.1.1", "001.2.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112", "0000000000000",
            "7", "12", "+", "+49 (30) 123-4567", "+1", " ", " ", "-", "é", "😀", "_", "()", "\n", "word", "9" * 25]
    texts = ["".join(rng.choices(bits, k=rng.randrange(1, 40))) for _ in range(400)]
    texts += [None, "", "1.2.3.4 " * 2500, "9" * 50_000, "a" * 50_000 + "@b.cc", "a@b" + ".c" * 20_000, "+1" + " " * 20_000]
    docs = spark.createDataFrame([(i, text, 1, "clash") for i, text in enumerate(texts)], "doc_id long, text string, spans long, email string")
    for row in personal_data.personal_spans(docs).collect():
        text = texts[row["doc_id"]] or ""
        expected = [(kind, m.start(), m.end()) for kind, (pattern, valid) in PLAIN.items() for m in re.finditer(pattern, text) if valid(m[0])]
        assert [tuple(s)[:3] for s in row["spans"] if s["kind"] in PLAIN] == expected
    assert personal_data.personal_spans(docs.limit(0)).count() == 0


def test_checksums_and_context_confirm_the_rest(spark):
    cases = {
        "My IBAN is DE89 3704 0044 0532 0130 00.": {("iban", "DE89 3704 0044 0532 0130 00", 1.0)},
        "GB82WEST12345698765432": {("iban", "GB82WEST12345698765432", 0.8)},
        "DE89 3704 0044 0532 0130 01": set(),
        "call 030 1234 5678 now": {("local_phone", "030 1234 5678", 0.6)},
        "order 030 1234 5678 now": set(),
        "SSN 123-45-6789": {("social_security", "123-45-6789", 0.6)},
        "part 123-45-6789": set(),
        "the example address 10.0.0.1": {("ip", "10.0.0.1", 0.5)},
        "the server 10.0.0.1": {("ip", "10.0.0.1", 0.8)},
        "version 10.0.0.1": {("ip", "10.0.0.1", 0.2)},
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    for row in personal_data.personal_spans(docs).collect():
        text = list(cases)[row["doc_id"]]
        assert {(s["kind"], text[s["start"] : s["end"]], s["score"]) for s in row["spans"]} == cases[text], text
