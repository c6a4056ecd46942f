"""Operators on texts against plain brute-force versions.

All texts, credentials and conversations here are made up for the tests.
"""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridflow.llm import (
    decontamination, jaccard_join, packing, preference_format, queries, secrets, substring_dedup, suffix_dedup,
    toxicity,
)

SCHEMA = "doc_id long, text string, id string, part long"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, periodic, long, short, empty and null texts."""
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz é".split()) + str(rng.randrange(90)) for _ in range(n))
    base, line = prose(120), prose(40)
    near = base.split()
    near[60] = "changed"
    made = [base, base, " ".join(near), base.upper(), prose(60) + " " + line, line + "\n" + prose(50), "x " * 400, "x " * 90,
            "é" * 300, "é" * 250, None, "", "  ", "one", "ONE", "one two three", prose(6000), line, None]
    made += [prose(30) for _ in range(20)]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_of_earlier_documents_go(docs, texts, no_docs):
    first = {}
    for i, text in texts.items():
        own = words(text)
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k : k + 13]), i)
    got = {r["doc_id"]: r for r in substring_dedup.remove_passages(docs, substring_dedup.repeated_passages(docs, group_size=500)).collect()}
    for i, text in texts.items():
        own, gone = words(text), set()
        for k in range(len(own) - 12):
            if first[tuple(own[k : k + 13])] < i:
                gone |= set(range(k, k + 13))
        assert got[i]["kept"] == " ".join(w for k, w in enumerate(own) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(own), len(gone))
    assert substring_dedup.repeated_passages(no_docs).count() == 0


def test_repeated_strings_go(docs, texts, no_docs):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k : k + 200] for b in raw.values() for k in range(len(b) - 199))
    got = {r["doc_id"]: r for r in suffix_dedup.remove_strings(docs, suffix_dedup.repeated_strings(docs)).collect()}
    for i, b in raw.items():
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone[k : k + 200] = True
        assert bytes(got[i]["kept"]) == np.frombuffer(b, np.uint8)[~gone[:-1]].tobytes()
        assert got[i]["n_spans"] == (np.diff(np.r_[0, gone.astype(int)]) == 1).sum()
    assert suffix_dedup.repeated_strings(no_docs).count() == 0


def test_similar_documents_are_grouped(docs, texts, no_docs):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in texts.items():
        own = words((text or "").translate(fold))
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert jaccard_join.similar_documents(no_docs).count() == 0


def test_copies_of_one_text_cost_a_comparison_each(spark, monkeypatch):
    """Each copy changes other words, so it is alike to the text but not to the other copies."""
    compared, verify = [], jaccard_join._linked
    monkeypatch.setattr(jaccard_join, "_linked", lambda pairs, *rest: (compared.append(pairs.count()), verify(pairs, *rest))[1])
    base = [f"w{k}" for k in range(300)]
    for copies in (200, 1000):
        compared.clear()
        rng, rows = random.Random(copies), [(5, " ".join(base))]
        for i in range(copies):
            own = base.copy()
            for k in rng.sample(range(5, 295, 10), 6):
                own[k] = f"new{i}-{k}"
            rows.append((10 + i, " ".join(own)))
        docs = spark.createDataFrame(rows[::-1], "doc_id long, text string")
        assert {r["component_id"] for r in jaccard_join.similar_documents(docs).collect()} == {5}
        assert sum(compared) <= 1.2 * copies


def test_benchmark_items_are_found(spark, docs, texts, no_docs):
    own = words(texts[16])
    items = {1: " ".join(own[3000:3040]), 2: texts[17].upper(), 3: "one two", 4: None, 5: "nothing like this is in any text"}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    shingles = lambda t: {tuple(w[k : k + 5]) for w in [words((t or "").lower())] for k in range(len(w) - 4)}
    expected = {(i, k) for i, t in texts.items() for k, item in items.items()
                if shingles(item) and 100 * len(shingles(item) & shingles(t)) >= 80 * len(shingles(item))}
    found = decontamination.contained_items(docs, table)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
    assert {(16, 1), (17, 2), (4, 2), (5, 2)} <= expected
    assert decontamination.contained_items(no_docs, table).count() == 0


def test_secrets_are_found_and_redacted(spark):
    key = "q8Zr2LmX0pVt7Kd4"
    cases = {
        f'password = "{key}"': {"assign", "literal"},
        f'k = "{key}"\ndb.password = k': {"literal"},
        f"API_KEY: {key}": {"assign", "literal"},
        "AKIA" + "Q3" * 8: {"access"},
        "0123456789abcdef" * 2: {"hex"},
        'password = "changeme-example-1"': {"assign"},
        "the token is short: a1b2": set(),
        "plain words only": set(),
        "": set(),
        None: set(),
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r["doc_id"]: r["spans"] for r in secrets.secret_spans(docs).collect()}
    for i, (text, kinds) in enumerate(cases.items()):
        assert {s["kind"] for s in got[i]} == kinds, text
    shown = {r["doc_id"]: r["text"] for r in secrets.redact(docs).collect()}
    assert not any(key in (t or "") for t in shown.values())
    assert (shown[7], shown[8], shown[9]) == ("plain words only", "", None)


@pytest.mark.parametrize("sent_rows", [0, 500_000])
def test_pieces_have_the_tokenizers_ids(docs, texts, no_docs, monkeypatch, sent_rows):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "SENT_ROWS", sent_rows)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, expected = Tokenizer.from_file(file), set()
    for i, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected |= {(i, n, at, len(ids[at : at + 64]), ids[at : at + 64].tobytes()) for n, at in enumerate(range(0, len(ids), 64))}
    packed = packing.pack(packing.token_pieces(docs, file, capacity=64), capacity=64).collect()
    assert {(*r[:4], bytes(r["ids"])) for r in packed} == expected and len(packed) == len(expected)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack(packing.token_pieces(no_docs, file)).count() == 0


def test_packed_corpus_holds_every_token(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = defaultdict(list)
    for r in sorted(corpus_pipeline.pack_sequences(spark, docs, "").collect(), key=lambda r: r["start"]):
        got[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert got == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    digests = {(r["doc_id"], r["start"]): r["ids_crc32"] for r in queries.packed_documents(spark, str(tmp_path)).collect()}
    assert digests == {(i, at): zlib.crc32(np.array(ids[at : at + 4096], "<u4").tobytes())
                       for i, ids in got.items() for at in range(0, len(ids), 4096)}


def test_word_memory_stays_small():
    from tokenizers import Tokenizer

    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    letters, plain = "abcdefghij", Tokenizer.from_str(tokenizer)
    word = lambda k: "".join(letters[int(c)] for c in str(k))  # made-up words, each of them new
    tracemalloc.start()
    memory = packing.WordIds(tokenizer)
    for k in range(100_000, 700_000, 1000):
        text = " ".join(map(word, range(k, k + 1000))) + " The same End."
        ids = memory.encode(text)
        if k % 100_000 == 0:
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    used, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert used < 60 << 20


def test_exact_complements_waste_nothing():
    layouts = packing.plan_layouts({60: 5, 40: 5, 50: 4, 30: 2, 20: 2}, 100)
    assert all(sum(lengths) == 100 for lengths, _ in layouts)
    used = Counter()
    for lengths, n in layouts:
        used.update({length: k * n for length, k in Counter(lengths).items()})
    assert used == {60: 5, 40: 5, 50: 4, 30: 2, 20: 2}


def test_preferences_share_a_prompt(spark):
    schema = "pair_id long, turn long, role string, text string"
    same = [(1, 0, "user", "Hi"), (1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    chosen = spark.createDataFrame([*same, (1, 2, "user", "Why?"), (1, 3, "assistant", "So."), (2, None, None, None), (None, 0, "user", "x")], schema)
    rejected = spark.createDataFrame([*same, (1, 2, "user", "Why?"), (1, 3, "assistant", "No é!"), (2, None, None, None)], schema)
    rows = {(r["pair_id"], r["part"]): r for r in preference_format.preference_rows(chosen, rejected).collect()}
    assert set(rows) == {(1, "prompt"), (1, "chosen"), (1, "rejected"), (2, "prompt")}
    assert rows[1, "prompt"]["text"] == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nWhy?<|end|>\n"
    assert rows[1, "prompt"]["trained"] == []
    for part, said in (("chosen", "So."), ("rejected", "No é!")):
        (span,) = rows[1, part]["trained"]
        assert rows[1, part]["text"][span["start"] : span["end"]] == said + "<|end|>\n"


def test_toxic_texts_score_high(spark):
    rng = random.Random(5)
    rows = []
    for i in range(700):
        own = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(5, 80))]
        if toxic := i % 4 == 0:
            own.insert(rng.randrange(len(own)), rng.choice(["Grumblefink!", "snarkwort"]))  # made-up insults
        rows.append((i, " ".join(own), rng.choice(["en", "de", None]), int(toxic)))
    docs = spark.createDataFrame([r[:3] for r in rows] + [(1000, None, None), (1001, "", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] < 500] + [(501, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    right = [(scores[r[0]] >= 0.5) == bool(r[3]) for r in rows if r[0] >= 500]
    assert np.mean(right) > 0.9
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1000] == scores[1001] < 0.5
    unlabelled = toxicity.fit(docs, labels.where(F.lit(False)))
    assert toxicity.score(docs, unlabelled).where("score >= 0.5").count() == 0


def test_long_texts_are_learned_from_in_every_part(spark):
    filler = " ".join(f"w{k}" + 1500 * "o" for k in range(40))
    rows = [(i, f"{filler} {'snarkwort' if i % 2 else 'daisy'} w{i}", "en", i % 2) for i in range(120)]  # a made-up insult
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows[:100]], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.fit(docs, labels, part_rows=50)).collect()}
    apart = np.mean([scores[i] for i in range(101, 120, 2)]) - np.mean([scores[i] for i in range(100, 120, 2)])
    assert apart > 0.1


def test_no_models_stay_on_disk_after_learning(spark):
    rows = [(i, f"w{i} {'snarkwort' if i % 2 else 'daisy'}", "en", i % 2) for i in range(100)]  # a made-up insult
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, toxic int")
    size = lambda: sum(p.stat().st_size for p in Path(spark.sparkContext._temp_dir).rglob("*") if p.is_file())
    before = size()
    model = toxicity.fit(docs, labels, part_rows=50)
    assert size() - before < model.words.nbytes / 2


def test_few_unlabelled_texts_are_moved_and_words_are_kept(spark):
    texts = ["a b c " * 50, "", None, "\u00dcber \u00e9t\u00e9 a", "d"] + [f"w{i} w{i * i} a b" for i in range(495)]
    docs = spark.createDataFrame([(i, x, "en") for i, x in enumerate(texts)], "id long, text string, lang string").repartition(4)
    known = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(999, 1)], "id long, label int")
    found = toxicity.candidate_words(docs, known, 1 << 18).toArrow()
    assert set(range(100)) <= set(found["id"].to_pylist()) and len(found) < 180
    ids, first = toxicity.unpacked(found)
    want, begins = toxicity.word_buckets(pa.array(texts), 1 << 18)
    for k, i in enumerate(found["id"].to_pylist()):
        assert np.array_equal(ids[first[k] : first[k + 1]], want[begins[i] : begins[i + 1]])


def test_toxic_documents_go_by_their_languages_threshold(spark, tmp_path, monkeypatch):
    model = toxicity.train(pa.array(["a"]), np.zeros(1), np.ones(1), buckets=64)
    model.prior[0], model.threshold, model.thresholds = 1.0, 0.5, {"en": 0.9, "de": 0.6}  # every text scores 0.73
    monkeypatch.setattr(toxicity, "fit", lambda docs, labels: model)
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(1, "a", "en"), (2, "a", "de"), (3, "a", None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()] == [1]


def test_scores_do_not_depend_on_blocks():
    model = toxicity.train(pa.array(["a b c", "d e f g"]), np.array([0.0, 1.0]), np.ones(2), buckets=64, least_steps=5)
    ids, first = toxicity.word_buckets(pa.array(["a b c d e f g h", None, "a", "c d"]), 64)
    whole = model.features(model.tables(), ids, first)
    assert np.allclose(whole, model.features(model.tables(), ids, first, block=2))
