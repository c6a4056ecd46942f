"""Exact similarity join of documents by their word n-grams, with skipping by set relations.

Documents link when the Jaccard similarity of their sets of ``width``-word shingles is at
least ``percent`` / 100. The result names each document's component of linked documents.

1. Documents with equal sets share one entry.
2. A set can only have a partner if all but ``(100 - percent)`` % of its shingles occur in
   other sets. Counting that on the half of all shingles with small hashes rules out most
   documents before any pair is looked at, and never one that has a partner.
3. Among the rest, the sets that have each shingle are counted. A set is indexed by its
   rarest shingles, of which linked sets share one. Shingles of one set alone need no list,
   but take up the room that the set has for differences.
4. Index lists are compared in blocks. In each round every block of a list offers one set,
   its pivot, which is compared with the list's others. The pivot is the set whose shingles are
   the most common, as are those of a text from which the others were made: copies that are alike
   to it, but not to each other, are then joined at once. What a set links to, its pivot's links
   answer as well: sets that are already in one component skip one another, and lists whose
   sets are all related are skipped as a whole. What remains is cut into more and smaller
   blocks, until each set has met every unrelated one that shares its list.

So a group of thousands of near copies costs a few comparisons a member, not one for each
pair, and no link between components is lost.

Null texts and texts without words have no shingles and link with nothing; texts with fewer
words than ``width`` have one shingle, the whole. Only A-Z is folded to lower case. Rows that
repeat an id must repeat its text. Rows without an id are left out. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm import matching
from gridflow.llm.hashing import mix, text_bytes, window_hashes, words
from gridflow.operators.graph import connected_components
from gridflow.session import fresh_dir

_HALF = np.uint64(1 << 63)


def shingle_sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each row: hashes, rows and places, ordered by place."""
    hashes, _, _, first = words(*text_bytes(batch["text"]), fold_case=True)
    counts = np.diff(first)
    windows = window_hashes(hashes, width)
    rows = np.repeat(np.arange(len(counts)), counts)
    full = np.flatnonzero(np.arange(len(windows)) + width <= first[1:][rows[: len(windows)]])
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = np.array([window_hashes(hashes[first[i] : first[i + 1]], counts[i])[0] for i in short], np.uint64)
    places = np.r_[full, first[short]]
    values = np.r_[windows[full], whole + np.uint64(1)]
    _, one = np.unique(values ^ mix(rows[places].astype(np.uint64) + np.uint64(1)), return_index=True)
    one = one[np.argsort(places[one])]
    return values[one], rows[places[one]], places[one]


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for _, part in matching.slices(batches):
        values, rows, _ = shingle_sets(part, width)
        n = np.bincount(rows, minlength=len(part))
        low = np.bincount(rows, values < _HALF, len(part)).astype(np.int64)
        sums = [np.r_[np.uint64(0), np.cumsum(x)] for x in (values, mix(values + np.uint64(7)))]
        ends = np.cumsum(n)
        prints = [(s[ends] - s[ends - n]).view(np.int64) for s in sums]
        yield pa.RecordBatch.from_arrays([part["id"], *(pa.array(x) for x in (n, low, *prints))], ["id", "n", "low", "a", "b"])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for _, part in matching.slices(batches):
        values, rows, _ = shingle_sets(part, width)
        values = values[np.lexsort((values, rows))].view(np.int64)
        offsets = np.r_[0, np.cumsum(np.bincount(rows, minlength=len(part)))]
        yield pa.RecordBatch.from_arrays([part["id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)],
                                         ["id", "shingles"])


def _stored(frame: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _candidates(source: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Ids of one document for each distinct set that may have a partner."""
    total = sets.agg(F.sum("low")).first()[0] or 0
    groups = np.uint64(max(1, total // matching.GROUP_VALUES))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in matching.slices(batches):
            values, rows, places = shingle_sets(part, width)
            low = values < _HALF
            values, rows, places = values[low], rows[low], places[low]
            sent = np.zeros(len(values), bool)
            sent[np.unique(values, return_index=True)[1]] = True
            used, at = np.unique(rows, return_index=True)
            yield matching.pack(number, part["id"].to_numpy()[used], places[at], places, values,
                                (values % groups).astype(np.int64), matching.repeated(values), sent)

    shared = matching.by_document(
        matching.compare(source.mapInArrow(send, matching.PACKED), lambda values, _: matching.repeated(values)), 0)
    unique = sets.where("n > 0").groupBy("a", "b", "n").agg(F.min(F.struct("id", "low")).alias("first")) \
        .select("first.id", "first.low", "n")
    spare = F.col("n") - F.ceil(F.col("n") * percent / 100)
    return unique.join(shared.select("id", F.col("n").alias("shared")), "id", "left") \
        .where(F.coalesce("shared", F.lit(0)) >= F.col("low") - spare).select("id")


def _levels(sets: DataFrame) -> DataFrame:
    """``id, places, levels``: which of a set's shingles other sets have too, and how common they are.

    ``levels`` are bytes that grow with the logarithm of the number of sets. A task sends one
    row for each batch of sets and group of shingles. The group's task adds up the counts of all
    batches, and the answers return by batch.
    """
    total = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    groups = np.uint64(max(1, total // matching.GROUP_VALUES))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
            table = [batch["id"].to_numpy(), np.r_[0, np.cumsum(pc.list_value_length(batch["shingles"]).to_numpy())].astype(np.int64)]
            values = batch["shingles"].flatten().to_numpy().view(np.uint64)
            order = np.lexsort((values, values % groups))
            values = values[order]
            first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])
            counts = np.diff(np.r_[first, len(values)]).astype(np.uint32)
            group = (values[first] % groups).astype(np.int64)
            cuts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][: len(group)])
            rows = []
            for low, high in zip(cuts, np.r_[cuts[1:], len(group)]):
                marks = order[first[low] : first[high] if high < len(first) else len(order)].astype(np.uint32)
                # The first row of a batch carries the ids of its sets and where each begins.
                rows.append((int(group[low]), number, *(matching.dump(x if low == 0 else x[:0]) for x in table),
                             values[first[low:high]].tobytes(), matching.dump(counts[low:high]), matching.dump(marks)))
            columns = list(zip(*rows)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.binary()] * 5)],
                                             ["part", "batch", "ids", "firsts", "values", "counts", "marks"])

    def count(table: pa.Table) -> pa.Table:
        values = [np.frombuffer(x.as_py(), np.uint64) for x in table["values"]]
        counts = [matching.load(x.as_py(), np.uint32) for x in table["counts"]]
        _, same = np.unique(np.concatenate(values), return_inverse=True)
        n = np.bincount(same, np.concatenate(counts))
        level = np.where(n > 1, np.minimum(8 * np.log2(n), 255), 0).astype(np.uint8)[same]
        marks, levels = [], []
        for mark, own, times in zip(table["marks"], np.split(level, np.cumsum([len(x) for x in values])[:-1]), counts):
            own = np.repeat(own, times)
            marks.append(matching.dump(matching.load(mark.as_py(), np.uint32)[own > 0]))
            levels.append(own[own > 0].tobytes())
        return pa.table({"batch": table["batch"], "ids": table["ids"], "firsts": table["firsts"],
                         "marks": pa.array(marks, pa.binary()), "levels": pa.array(levels, pa.binary())})

    def gather(table: pa.Table) -> pa.Table:
        ids, firsts = (np.concatenate([matching.load(x.as_py()) for x in table[c]]) for c in ("ids", "firsts"))
        marks = np.concatenate([matching.load(x.as_py(), np.uint32) for x in table["marks"]])
        levels = np.concatenate([np.frombuffer(x.as_py(), np.uint8) for x in table["levels"]])
        order = np.argsort(marks)
        marks, levels = marks[order], levels[order]
        cuts = np.searchsorted(marks, firsts)
        used = np.flatnonzero(np.diff(cuts))
        return pa.table({"id": ids[used],
                         "places": pa.array([matching.dump((marks[cuts[i] : cuts[i + 1]] - firsts[i]).astype(np.uint32)) for i in used], pa.binary()),
                         "levels": pa.array([levels[cuts[i] : cuts[i + 1]].tobytes() for i in used], pa.binary())})

    return sets.select("id", "shingles").mapInArrow(send, "part long, batch long, ids binary, firsts binary, values binary, counts binary, marks binary") \
        .groupBy("part").applyInArrow(count, "batch long, ids binary, firsts binary, marks binary, levels binary") \
        .groupBy("batch").applyInArrow(gather, "id long, places binary, levels binary")


def _index(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle, id, rarity, n, rest``: each set's rarest shingles, as many as linked sets must share one of.

    ``rest`` is the number of the set's shingles from this one on, in the order that all sets
    share. ``rarity`` is lower for sets with more common shingles.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[list, ...] = ([], [], [], [], [])
            for key, own, places, levels in zip(batch["id"].to_pylist(), batch["shingles"], batch["places"], batch["levels"]):
                own = own.values.to_numpy()
                level = np.zeros(len(own), np.uint8)
                level[matching.load(places.as_py(), np.uint32)] = np.frombuffer(levels.as_py(), np.uint8)
                alone = len(own) - len(levels.as_py())
                chosen = np.lexsort((own, level))[alone : len(own) - -(-len(own) * percent // 100) + 1]
                rarity = int(1000 * (255 - level.mean()))
                for column, value in zip(found, (own[chosen], key, rarity, len(own), len(own) - alone - np.arange(len(chosen)))):
                    column.append(value if isinstance(value, np.ndarray) else np.full(len(chosen), value))
            if found[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in found],
                                                 ["shingle", "id", "rarity", "n", "rest"])

    return sets.join(_levels(sets), "id").mapInArrow(choose, "shingle long, id long, rarity long, n long, rest long")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``p, q`` whose sets are similar enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = np.count_nonzero(both[1:] == both[:-1])
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["p", "q"]).filter(pa.array(keep, pa.bool_()))

    of = lambda key, name: sets.select(F.col("id").alias(key), F.col("shingles").alias(name))
    return pairs.join(of("p", "x"), "p").join(of("q", "y"), "q").select("p", "q", "x", "y").mapInArrow(verify, "p long, q long")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id`` of every document; ``id_col`` holds whole numbers."""
    source = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"),
                                                          F.col(text_col).cast("string").alias("text"))
    described = _stored(source.mapInArrow(lambda b: _describe(b, width), "id long, n long, low long, a long, b long"), "shingle-counts")
    candidates = _candidates(source, described, width, percent)
    sets = _stored(source.join(candidates, "id").dropDuplicates(["id"]).mapInArrow(lambda b: _sets(b, width), "id long, shingles array<long>"),
                   "shingle-sets")
    lists = _stored(_index(sets, percent).withColumn("component", F.col("id")), "shingle-index")
    members = sets.select("id", F.col("id").alias("component"))
    blocks = 1
    while True:
        # Lists whose sets are all related need no comparison.
        open_lists = lists.groupBy("shingle").agg(F.min("component").alias("a"), F.max("component").alias("b")) \
            .where("a < b").select("shingle")
        lists = _stored(lists.join(open_lists, "shingle"), "shingle-index")
        if lists.isEmpty():
            break
        pivots = lists.groupBy("shingle", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")) \
            .agg(F.min(F.struct("rarity", "id", "component", "n", "rest")).alias("pivot")).select("shingle", "pivot.*")
        # At the first shingle that two sets share, what they can still have in common is the
        # shorter rest. Later shingles of the pair may be skipped by position, this one never is.
        other = pivots.select("shingle", F.col("id").alias("q"), F.col("component").alias("c"), F.col("n").alias("m"),
                              F.col("rest").alias("other_rest"))
        pairs = lists.join(other, "shingle").where(F.col("component") != F.col("c")) \
            .where((100 + percent) * F.least("rest", "other_rest") >= percent * (F.col("n") + F.col("m"))) \
            .select(F.greatest("id", "q").alias("p"), F.least("id", "q").alias("q")).distinct()
        links = _linked(pairs, sets, percent)
        own = lambda key: members.select(F.col("id").alias(key), F.col("component").alias(f"component_{key}"))
        merged = connected_components(links.join(own("p"), "p").join(own("q"), "q"), "component_p", "component_q")
        merged = merged.select(F.col("node").alias("component"), F.col("component").alias("now"))
        renew = lambda frame: frame.join(merged, "component", "left").withColumn("component", F.coalesce("now", "component")).drop("now")
        members = _stored(renew(members), "components")
        # A pivot has met its whole list.
        lists = renew(lists.join(pivots.select("shingle", "id"), ["shingle", "id"], "left_anti"))
        blocks *= 8
    # The smallest id of each equal set stands for it, so components keep their smallest id.
    classes = described.where("n > 0").groupBy("a", "b", "n").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    named = _stored(classes.join(members.withColumnRenamed("id", "first"), "first", "left")
                    .select("a", "b", "n", "copies", F.coalesce("component", "first").alias("component")), "classes")
    # A set that more than a thousandth of the documents have would fill one task of a shuffle.
    # There are fewer than a thousand such sets, so they are sent to every task instead.
    often = F.col("copies") * 1000 > described.count()
    equal, common = ["a", "b", "n"], F.broadcast(named.where(often).drop("copies"))
    filled = described.where("n > 0")
    parts = [filled.join(common, equal),
             filled.join(common, equal, "left_anti").join(named.where(~often).drop("copies"), equal),
             described.where("n = 0").withColumn("component", F.col("id"))]
    return reduce(DataFrame.unionByName, parts).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
