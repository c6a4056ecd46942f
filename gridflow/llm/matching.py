"""Finding 64-bit values that occur more than once among all documents.

Operators that look for repeated text reduce it to values, such as hashes of word windows,
and need to know which of a document's values occur elsewhere. Sending a row for each value
would cost several times the input. Here each task packs the values of a slice of documents
into a few binary rows, one for each group of values, and the tasks that receive a group
compare plain arrays. Answers return packed by slice and leave as one row per document.

Values that repeat within a slice are settled there, and only one of them is sent. So a value
that stands in a third of all documents costs its group one entry a slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Columns of answers: ``found`` places, and for runs of places how many follow one another.
ANSWERS = "slice long, ids binary, firsts binary, found binary, lengths binary"
#: Bytes of text handled at once in a task.
SLICE_BYTES = 8 << 20
#: Values that a group should hold, so that a task can sort them in memory.
GROUP_VALUES = 2_000_000

#: Columns of the rows that ``pack`` makes.
PACKED = "part long, slice long, ids binary, firsts binary, marks binary, values binary, found binary"


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[int, pa.RecordBatch]]:
    """Pieces of the batches with about ``SLICE_BYTES`` of text, each with a number of its own."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(), dtype=np.int64)
        at = 0
        while at < len(batch):
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
            yield number, batch.slice(at, end - at)
            number += 1
            at = end


def dump(numbers: np.ndarray) -> bytes:
    """Whole numbers as bytes, all first bytes before all second ones, so that zeros compress."""
    numbers = np.ascontiguousarray(numbers)
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def load(data: bytes, kind: type = np.int64) -> np.ndarray:
    """What ``dump`` was given."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def later(values: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each value also occurs with a smaller id."""
    order = np.argsort(values)
    values, ids = values[order], ids[order]
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])
    found = np.empty(len(values), bool)
    if len(values):
        least = np.minimum.reduceat(ids, starts)
        found[order] = ids > np.repeat(least, np.diff(np.r_[starts, len(values)]))
    return found


def repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    values = values[order]
    same = values[1:] == values[:-1]
    found = np.empty(len(values), bool)
    found[order] = np.r_[False, same][: len(values)] | np.r_[same, False][: len(values)]
    return found


def pack(number: int, ids: np.ndarray, firsts: np.ndarray, marks: np.ndarray, values: np.ndarray,
         groups: np.ndarray, found: np.ndarray, sent: np.ndarray) -> pa.RecordBatch:
    """A slice's values as one row for each group.

    ``marks`` ascend and number the values' places in the slice; document ``i`` has the places
    from ``firsts[i]``. ``found`` values are known to match; only ``sent`` ones are compared.
    """
    order = np.argsort(groups, kind="stable")
    order = order[(sent | found)[order]]
    groups = groups[order]
    cuts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True]) if len(groups) else np.zeros(1, np.int64)
    rows = []
    for low, high in zip(cuts, cuts[1:]):
        of = order[low:high]
        docs = np.unique(np.searchsorted(firsts, marks[of], "right") - 1)
        send = of[sent[of]]
        rows.append((int(groups[low]), number, dump(ids[docs]), dump(firsts[docs]), dump(np.diff(marks[send], prepend=0)),
                     values[send].tobytes(), dump(marks[of[found[of]]])))
    columns = list(zip(*rows)) or [[]] * 7
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.binary()] * 5)],
        ["part", "slice", "ids", "firsts", "marks", "values", "found"])


def compare(packed: DataFrame, rule: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Apply ``rule(values, ids)`` within each group; found places return by slice."""

    def settle(table: pa.Table) -> pa.Table:
        marks, ids, values = [], [], []
        for row in table.select(["ids", "firsts", "marks", "values"]).to_pylist():
            at = np.cumsum(load(row["marks"]))
            docs = np.searchsorted(load(row["firsts"]), at, "right") - 1
            marks.append(at)
            ids.append(load(row["ids"])[docs])
            values.append(np.frombuffer(row["values"], np.uint64))
        found = rule(np.concatenate(values), np.concatenate(ids))
        cuts = np.cumsum([len(x) for x in marks])[:-1]
        now = [dump(np.r_[m[f], load(known.as_py())]) for m, f, known in zip(marks, np.split(found, cuts), table["found"])]
        return pa.table({"slice": table["slice"], "ids": table["ids"], "firsts": table["firsts"],
                         "found": pa.array(now, pa.binary()), "lengths": pa.nulls(len(now), pa.binary())})

    return packed.groupBy("part").applyInArrow(settle, ANSWERS)


def by_document(answers: DataFrame, width: int = 1) -> DataFrame:
    """``id, starts, ends, n``: the runs covered by found places, each place ``width`` long.

    Places count from the document's first. ``n`` is the number of found places. With a
    ``width`` of 0 nothing joins, and ``starts`` lists the found places.
    """

    def gather(table: pa.Table) -> pa.Table:
        ids, firsts, found = (np.concatenate([load(x.as_py()) for x in table[c]]) for c in ("ids", "firsts", "found"))
        lengths = np.concatenate([load(n.as_py()) if n.is_valid else np.ones(len(x.as_py()) // 8, np.int64)
                                  for n, x in zip(table["lengths"], table["found"])])
        firsts, at = np.unique(firsts, return_index=True)
        ids = ids[at]
        order = np.lexsort((-lengths, found))
        found, lasts = found[order], np.maximum.accumulate((found + lengths)[order])
        new = np.maximum(lasts - np.maximum(found, np.r_[0, lasts[:-1]][: len(found)]), 0)
        found, lasts, new = (x[new > 0] for x in (found, lasts, new))
        docs = np.searchsorted(firsts, found, "right") - 1
        ends = lasts - 1 + width
        begins = np.flatnonzero(np.r_[True, (found[1:] > ends[:-1]) | (docs[1:] > docs[:-1]) | (width == 0)][: len(found)])
        ends = ends[np.r_[begins[1:], len(found)][: len(begins)] - 1]
        runs = docs[begins]
        have, first = np.unique(runs, return_index=True)
        offsets = pa.array(np.r_[first, len(runs)], pa.int32())
        starts, ends = (pa.ListArray.from_arrays(offsets, pa.array(x - firsts[runs])) for x in (found[begins], ends))
        n = np.bincount(docs, new, len(firsts)).astype(np.int64)[have]
        return pa.table({"id": ids[have], "starts": starts, "ends": ends, "n": n})

    return answers.groupBy("slice").applyInArrow(gather, "id long, starts array<long>, ends array<long>, n long")
