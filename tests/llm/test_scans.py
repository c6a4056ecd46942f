"""Secrets against a plain search, and labels that must not be learned from. All texts and credentials are made up."""

import hashlib
import random
import re
import zlib

from gridflow.llm import queries

PLAIN = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
]


def test_secrets_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(9)
    bits = ["password", "Token", "SECRET", "api_key", "apikey", "=", ":", " ", " ", '"', "'", "AKIA", "Q3" * 6, "AKIAAKIA", "ab12cd34" * 4, "deadbeef",
            "é", "😀", "word", "x" * 8, "+/_.", "\n", "K"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(1, 40))) for _ in range(500)] + [None, ""]
    spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans long").write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.document_secrets(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = sorted((m.start(), place, m.end()) for place, (_, pattern, valid) in enumerate(PLAIN) for m in pattern.finditer(texts[row["doc_id"]] or "") if valid(m))
        listed = [f"{PLAIN[place][0]}:{start}:{end}" for start, place, end in found]
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind, _, _ in PLAIN] == [sum(place == i for _, place, _ in found) for i in range(3)]
        assert set(listed) <= set(row["spans"].split(","))


def test_held_out_labels_are_never_learned_from(spark, tmp_path):
    rng = random.Random(2)
    held_out = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    docs = [(i, " ".join(f"w{rng.randrange(50)}" for _ in range(20)) + (" grumblefink" if i % 3 == 0 else ""), "en") for i in range(200)]
    scores = []
    for name, changed in (("a", lambda i: False), ("b", held_out)):
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame(docs, "doc_id long, text string, lang string").coalesce(1).write.parquet(f"{folder}/documents.parquet")
        labels = [(i, int((i % 3 == 0) != changed(i))) for i, _, _ in docs]
        spark.createDataFrame(labels, "doc_id long, toxic int").coalesce(1).write.parquet(f"{folder}/labels.parquet")
        scores.append({r["doc_id"]: (r["held_out"], r["score"]) for r in queries.document_toxicity(spark, folder).collect()})
    assert scores[0] == scores[1]
    assert {i: h for i, (h, _) in scores[0].items()} == {i: held_out(i) for i, _, _ in docs}
