"""A convolutional text classifier for toxic documents, trained by Spark tasks in numpy.

Words are hashed to a fixed number of embeddings. Filters of several widths slide over a
text's words; each filter's strongest answer anywhere in the text is a feature, and a logistic
layer turns the features into a score. As a filter is linear in each of its words, its
answers to all hashed words are computed once, and scoring a text only adds table rows. So whole
texts of any length are scored, in slices, at a small cost a word.

The model learns from every labelled row and its whole text. Rows are dealt to parts by their id, and a task
learns from one part at a time. After each round over all rows, the weights are averaged: those of
a word over the parts that learned about it, by how many of their rows did. So only weights
reach the driver, however many rows there are. A fifth of the labelled rows is held back, and all of it serves to choose
a threshold for each language; languages with few toxic examples share one.

Null and empty texts get the score of a text without any signal. A null language has the
shared threshold. Rows without a label are not learned from. With only one label, or none,
every score is that label's share. Repeated rows are scored alike; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm import matching
from gridflow.llm.hashing import PUNCTUATION, text_bytes, words

WIDTHS = (1, 2, 3)
#: Labelled rows that a part should have, and bytes of text of all documents for each part at most.
PART_ROWS, PART_BYTES = 8000, 1 << 28
#: Rounds over all rows, and steps that few rows are repeated for.
ROUNDS, LEAST_STEPS = 6, 300
#: Scores are counted in this many steps when thresholds are chosen.
BINS = 4096
#: Most bits that mark the ids of labelled rows; with more rows than a sixteenth of them, more other texts are moved.
MOST_BITS = 1 << 26
#: Rows of weights that travel and are averaged together.
BLOCK = 1024


def word_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all rows, and each row's first word."""
    hashes, _, _, first = words(*text_bytes(texts), fold_case=True, space=PUNCTUATION)
    return (hashes % np.uint64(buckets)).astype(np.int32), first


def packed(ids: np.ndarray, codec: pa.Codec) -> bytes:
    """Hashed words of a text in little space: their low bytes, then the next ones, and so on, compressed."""
    return codec.compress(np.ascontiguousarray(ids.view(np.uint8).reshape(-1, 4).T), asbytes=True)


def unpacked(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all rows from the columns ``words`` and ``n``, and each row's first word."""
    codec, counts = pa.Codec("zstd"), batch["n"].to_numpy()
    own = [np.frombuffer(codec.decompress(x.as_buffer(), 4 * int(n)), np.uint8).reshape(4, -1).T for x, n in zip(batch["words"], counts)]
    ids = np.concatenate([np.empty((0, 4), np.uint8), *own])
    return np.ascontiguousarray(ids).view(np.int32).ravel(), np.r_[0, np.cumsum(counts, dtype=np.int64)]


@dataclass
class Model:
    """Weights of the classifier and its thresholds by language."""

    words: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    prior: np.ndarray
    threshold: float = 0.5
    thresholds: dict[str, float] = field(default_factory=dict)

    def tables(self) -> list[np.ndarray]:
        """For each width, what every word adds to each filter at each of its positions."""
        return [np.einsum("bd,wdf->wbf", self.words, f, optimize=True) for f in self.filters]

    def features(self, tables: list[np.ndarray], ids: np.ndarray, first: np.ndarray, block: int = 1 << 15) -> np.ndarray:
        """Each row's strongest answer of each filter, and 0 where that is negative."""
        n, per = len(first) - 1, self.filters[0].shape[2]
        best = np.zeros((n, per * len(tables)), np.float32)
        rows = np.repeat(np.arange(n), np.diff(first))
        for low in range(0, len(ids), block):
            for k, table in enumerate(tables):
                width = len(table)
                at = ids[low : low + block + width - 1]
                m = len(at) - width + 1
                if m <= 0:
                    continue
                answer = table[0][at[:m]]
                for j in range(1, width):
                    answer += table[j][at[j : j + m]]
                own = rows[low : low + m]
                inside = own == rows[low + width - 1 : low + width - 1 + m]
                own, answer = own[inside], answer[inside]
                if len(own):
                    begins = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
                    part = best[own[begins], k * per : (k + 1) * per]
                    best[own[begins], k * per : (k + 1) * per] = np.maximum(
                        part, np.maximum.reduceat(answer, begins) + self.bias[k * per : (k + 1) * per])
        return best

    def scores(self, tables: list[np.ndarray], ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.features(tables, ids, first).astype(np.float64) @ self.out + self.prior[0])))


def _gradients(model: Model, ids: np.ndarray, first: np.ndarray, label: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weighted log loss for ``words, *filters, bias, out, prior``."""
    n, per, tables = len(label), model.filters[0].shape[2], model.tables()
    hidden = np.zeros((n, per * len(tables)), np.float32)
    where = np.full(hidden.shape, -1)
    for k, table in enumerate(tables):
        width, columns = len(table), slice(k * per, (k + 1) * per)
        for row in range(n):
            end, best = first[row + 1] - width + 1, None
            for low in range(first[row], end, 1 << 16):
                high = min(end, low + (1 << 16))
                part = table[0][ids[low:high]]
                for j in range(1, width):
                    part += table[j][ids[low + j : high + j]]
                at = part.argmax(0)
                top = part[at, np.arange(per)]
                more = np.ones(per, bool) if best is None else top > best
                best = top if best is None else np.maximum(best, top)
                where[row, columns] = np.where(more, at + low, where[row, columns])
            if best is not None:
                hidden[row, columns] = best + model.bias[columns]
    active = (hidden > 0) & (where >= 0)
    hidden *= active
    error = (1 / (1 + np.exp(-(hidden @ model.out + model.prior[0]))) - label) * weight / weight.sum()
    back = error[:, None] * model.out * active
    to_words, to_filters = np.zeros_like(model.words), [np.zeros_like(f) for f in model.filters]
    for k, filters in enumerate(model.filters):
        row, column = np.nonzero(active[:, k * per : (k + 1) * per])
        g = back[row, k * per + column].astype(np.float32)
        for j in range(len(filters)):
            word = ids[where[row, k * per + column] + j]
            np.add.at(to_words, word, g[:, None] * filters[j][:, column].T)
            np.add.at(to_filters[k][j].T, column, g[:, None] * model.words[word])
    return [to_words, *to_filters, back.sum(0), hidden.T @ error, np.array([error.sum()])]


def start(share: float, buckets: int = 1 << 18, size: int = 12, filters: int = 10, seed: int = 7) -> Model:
    """A model that has learned nothing yet but the share of label 1."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    words, own = normal(buckets, size), [normal(w, size, filters) / w for w in WIDTHS]
    # With a single label there is nothing to tell apart, so no filter counts.
    out = rng.normal(0, 0.3, filters * len(WIDTHS)) * (0 < share < 1)
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return Model(words, own, np.zeros(filters * len(WIDTHS), np.float32), out, np.array([np.log(share / (1 - share))]))


def learn(model: Model, ids: np.ndarray, first: np.ndarray, labels: np.ndarray, weights: np.ndarray, epochs: int,
          rates: tuple[float, float], batch: int = 48, seed: int = 7) -> np.ndarray:
    """Change the weights with Adam over shuffled batches; only words that a batch learns from move.

    The rate falls from the first to the second of ``rates``. Returns how many batches moved each word.
    """
    rng = np.random.default_rng(seed)
    parameters, moves = [model.words, *model.filters, model.bias, model.out, model.prior], np.zeros(len(model.words), np.int64)
    means, squares, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    for epoch in range(epochs):
        order = rng.permutation(len(labels))
        now = rates[0] + (rates[1] - rates[0]) * epoch / epochs
        for at in range(0, len(order), batch):
            rows, step = order[at : at + batch], step + 1
            own = [ids[first[r] : first[r + 1]] for r in rows]
            bounds = np.r_[0, np.cumsum([len(x) for x in own])]
            used, here = np.unique(np.concatenate(own), return_inverse=True)
            gradients = _gradients(replace(model, words=model.words[used]), here, bounds, labels[rows], weights[rows])
            moved = np.flatnonzero(gradients[0].any(axis=1))
            gradients[0], places = gradients[0][moved], [used[moved], *[...] * (len(parameters) - 1)]
            moves[used[moved]] += 1
            for p, g, m, s, place in zip(parameters, gradients, means, squares, places):
                m[place] += 0.1 * (g - m[place])
                s[place] += 0.01 * (g * g - s[place])
                p[place] -= (now * (m[place] / (1 - 0.9**step) / (np.sqrt(s[place] / (1 - 0.99**step)) + 1e-8))).astype(p.dtype)
    return moves


def train(texts: pa.Array, labels: np.ndarray, weights: np.ndarray, buckets: int = 1 << 18, rate: float = 0.02,
          least_steps: int = LEAST_STEPS, batch: int = 48) -> Model:
    """A model of texts that fit in memory."""
    model = start(np.average(labels, weights=weights) if len(labels) else 0.0, buckets)
    if len(np.unique(labels)) == 2:
        learn(model, *word_buckets(texts, buckets), labels, weights, max(ROUNDS, -(-least_steps * batch // len(labels))), (rate, 0.0), batch)
    return model


def _rows(model: Model) -> np.ndarray:
    """All weights but those of words, in rows as long as a word's."""
    flat = np.concatenate([np.ravel(p) for p in (*model.filters, model.bias, model.out, model.prior)]).astype(np.float64)
    return np.pad(flat, (0, -len(flat) % model.words.shape[1])).reshape(-1, model.words.shape[1])


def _moved(model: Model, keys: np.ndarray, change: np.ndarray) -> Model:
    """The model with changes added to its words and, after these, to its other rows."""
    words, others = model.words.copy(), _rows(model)
    of_words = keys < len(words)
    words[keys[of_words]] += change[of_words].astype(np.float32)
    others[keys[~of_words] - len(words)] += change[~of_words]
    parts, at = [], 0
    for p in (*model.filters, model.bias, model.out, model.prior):
        parts.append(others.ravel()[at : at + p.size].reshape(p.shape).astype(p.dtype))
        at += p.size
    return replace(model, words=words, filters=parts[:-3], bias=parts[-3], out=parts[-2], prior=parts[-1])


@contextmanager
def _sent(rows: DataFrame, model: Model) -> Iterator[Broadcast]:
    """The model on every executor, and off their disks and the driver's when it has served.

    A model inside a function that Spark runs would stay there until the driver happens to collect its garbage.
    """
    sent = rows.sparkSession.sparkContext.broadcast(model)
    try:
        yield sent
    finally:
        sent.destroy(blocking=True)


def _train_round(rows: DataFrame, model: Model, epochs: int, rates: tuple[float, float], seed: int) -> Model:
    """Let every partition of ``rows`` learn from its own rows, and average what changed."""
    size = model.words.shape[1]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("words", pa.binary()), ("n", pa.int32()), ("label", pa.int32())]))
        if not len(table):
            return
        model = sent.value
        after = replace(model, words=model.words.copy(), filters=[f.copy() for f in model.filters], bias=model.bias.copy(),
                        out=model.out.copy(), prior=model.prior.copy())
        moves = learn(after, *unpacked(table), table["label"].to_numpy().astype(np.float64), np.ones(len(table)), epochs, rates, seed=seed)
        words = np.flatnonzero(moves)
        others = _rows(after) - _rows(model)
        change = np.concatenate([after.words[words] - model.words[words], others.astype(np.float32)])
        n = np.r_[moves[words], np.full(len(others), len(table))].astype(np.int32)
        keys = np.r_[words, len(moves) + np.arange(len(others))].astype(np.int32)
        blocks, begins = np.unique(keys // BLOCK, return_index=True)
        bounds = np.r_[begins, len(keys)].astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.ListArray.from_arrays(bounds, keys % BLOCK), pa.ListArray.from_arrays(bounds, n),
                                          pa.ListArray.from_arrays(bounds * size, change.ravel())], ["block", "row", "n", "change"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for block, row, n, change in zip(*(batch[c] for c in ("block", "row", "n", "change"))):
                total, count = sums.setdefault(block.as_py(), (np.zeros((BLOCK, size)), np.zeros(BLOCK)))
                row, n = row.values.to_numpy(), n.values.to_numpy()
                total[row] += change.values.to_numpy().reshape(-1, size).astype(np.float64) * n[:, None]
                count[row] += n
        for block, (total, count) in sums.items():
            row = np.flatnonzero(count)
            mean = (total[row] / count[row, None]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([block * BLOCK + row], pa.list_(pa.int64())), pa.array([mean.ravel()], pa.list_(pa.float32()))],
                                             ["key", "change"])

    # Changes travel as arrays of floats, many words to a row, as they are most of what a round writes.
    with _sent(rows, model) as sent:
        found = rows.select("words", "n", "label").mapInArrow(apply, "block int, row array<int>, n array<int>, change array<float>") \
            .repartition("block").mapInArrow(average, "key array<bigint>, change array<float>").toArrow().combine_chunks()
    flat = lambda c: np.concatenate([x.flatten().to_numpy() for x in found[c].chunks])
    return _moved(model, flat("key"), flat("change").reshape(-1, size).astype(np.float64))


def best_threshold(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The threshold with the best balance (F1) of precision and recall, halfway to the next score."""
    order = np.argsort(-scores)
    scores, hits, all_rows = scores[order], np.cumsum((labels * weights)[order]), np.cumsum(weights[order])
    f1 = 2 * hits / (all_rows + hits[-1])
    f1[:-1][scores[:-1] == scores[1:]] = 0
    at = int(f1.argmax())
    return float((scores[at] + (scores[at + 1] if at + 1 < len(scores) else 0)) / 2)


def _choose_thresholds(rows: DataFrame, model: Model) -> Model:
    """The model with the best thresholds for ``rows``, of which only counts by score are collected."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        tables = model.tables()
        for batch in batches:
            scores = model.scores(tables, *unpacked(batch))
            place = np.minimum((scores * BINS).astype(np.int32), BINS - 1)
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["label"], pa.array(place)], ["lang", "label", "place"])

    with _sent(rows, model) as sent:
        counts = rows.select("words", "n", "lang", "label").mapInArrow(apply, "lang string, label int, place int") \
            .groupBy("lang", "label", "place").agg(F.count("*").alias("n")).persist()
        best = lambda found: best_threshold((np.array([r["place"] for r in found]) + 0.5) / BINS, np.array([r["label"] for r in found]),
                                            np.array([r["n"] for r in found]))
        found = counts.groupBy("label", "place").agg(F.sum("n").alias("n")).orderBy("place", "label").collect()
        toxic = sum(r["n"] for r in found if r["label"])
        if toxic >= 5 and any(not r["label"] for r in found):
            model = replace(model, threshold=best(found), thresholds={})
            enough = counts.where("lang is not null and label = 1").groupBy("lang").agg(F.sum("n").alias("toxic")).where("toxic >= 20")
            languages: dict[str, list] = {}
            for r in counts.join(enough, "lang").orderBy("lang", "place", "label").collect():
                languages.setdefault(r["lang"], []).append(r)
            model.thresholds.update({language: best(own) for language, own in languages.items()})
        counts.unpersist()
    return model


def candidate_words(texts: DataFrame, known: DataFrame, buckets: int) -> DataFrame:
    """Packed words of all texts whose id is in ``known``, and of few others.

    A bit for each hashed id of ``known`` tells most other texts before they are moved; a join leaves out the rest.
    """
    bits = min(MOST_BITS, 1 << max(10, (16 * known.count()).bit_length()))
    place = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(bits))
    found = known.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).alias("at")) \
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))).alias("bits")).toArrow()
    marked = np.zeros(bits // 64, np.int64)
    marked[found["at"].to_numpy()] = found["bits"].to_numpy()
    if texts.schema["id"].dataType != known.schema["id"].dataType:
        marked[:] = -1  # ids of two types may be equal and yet written differently

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            at = batch["place"].to_numpy()
            own = batch.filter(pa.array((marked[at // 64] >> (at % 64)) & 1 == 1))
            for _, part in matching.slices([own]):
                ids, first = word_buckets(part["text"], buckets)
                words = [packed(ids[a:b], codec) for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([part["id"], part["lang"], pa.array(words, pa.binary()), pa.array(np.diff(first), pa.int32())],
                                                 ["id", "lang", "words", "n"])

    return texts.withColumn("place", place).mapInArrow(read, f"id {texts.schema['id'].dataType.simpleString()}, lang string, words binary, n int")


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        label_col: str = "toxic", part_rows: int = PART_ROWS, rate: float = 0.02) -> Model:
    """Fit on all rows of ``labels`` that have a document, about ``part_rows`` of them to a task."""
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropDuplicates(["id"])
    n = known.count()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, buckets = max(1, -(-n // part_rows), -(-size // PART_BYTES)), 1 << 18

    # The join's partitions do not matter; those after it are the parts.
    rows = candidate_words(texts, known, buckets) \
        .join(known, "id").dropDuplicates(["id"]).repartition(parts, "id").sortWithinPartitions("id") \
        .withColumn("held", F.pmod(F.xxhash64("id"), F.lit(5)) == 0).persist(StorageLevel.DISK_ONLY)
    learned = rows.where("not held")
    counts = {r["label"]: r["n"] for r in learned.groupBy("label").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    model = start(counts.get(1, 0) / max(1, total), buckets)
    if len(counts) == 2:
        if parts == 1:
            model = _train_round(learned, model, max(ROUNDS, -(-LEAST_STEPS * 48 // total)), (rate, 0.0), 7)
        else:
            # Parts with few rows repeat them, so that they too make steps enough.
            epochs = max(1, -(-LEAST_STEPS * 48 * parts // (ROUNDS * total)))
            for k in range(ROUNDS):
                model = _train_round(learned, model, epochs, (rate * (1 - k / ROUNDS), rate * (1 - (k + 1) / ROUNDS)), 7 + k)
        model = _choose_thresholds(rows.where("held"), model)
    rows.unpersist()
    return model


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``id_col, score, toxic``: ``toxic`` says whether the score reaches the language's threshold."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.tables()
        for _, part in matching.slices(batches):
            scores = model.scores(tables, *word_buckets(part["text"], len(model.words)))
            least = np.array([model.thresholds.get(x, model.threshold) for x in part["lang"].to_pylist()], np.float64)
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(scores), pa.array(scores >= least)], ["id", "score", "toxic"])

    return source.mapInArrow(apply, f"id {source.schema['id'].dataType.simpleString()}, score double, toxic boolean") \
        .withColumnRenamed("id", id_col)
