"""Removing byte strings that occur more than once, by a radix sort of suffixes.

A byte is removed when it lies in a string of ``depth`` bytes that starts anywhere else too.
To find these strings it is enough to order the suffixes of all texts by their first
``depth`` bytes: suffixes that are then still equal are exactly the repeats. The order is
made from the most significant digit on, and a suffix that is alone after a pass drops out.

* The first digit decides which task sorts a suffix. Each window of ``depth`` bytes has a
  characteristic string of 32 bytes, its smallest by hash, so that equal windows have equal
  ones. Neighbouring windows mostly share it, and so travel together as one stretch of text.
  Characteristic strings that occur once end here, and most of the text with them.
* The later digits are blocks of the window, compared within the task.

A characteristic string may stand in a great part of all documents, such as in a licence
line. Windows of such strings are dealt by their own hash instead, so that no task gets them
all. Strings are judged on the text as it came. Matches never cross documents.

Null texts are empty. Rows that repeat an id must repeat its text; they then count as further
places. Rows without an id count as one document. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm import matching
from gridflow.llm.hashing import BLOCK, mix, powers, prefix_hash, text_bytes

_DIGIT = 32
_NO_ID = np.iinfo(np.int64).max
#: A characteristic string with this share of all stretches is dealt by window.
_COMMON = 1 / 2000
# A stretch as one number: its first window's start, its number of windows, and the place of
# its characteristic string after that start.
_BITS = 10


def _hashes(sums: np.ndarray, starts: np.ndarray | slice, width: int) -> np.ndarray:
    """Hashes of ``width`` bytes from each start."""
    if isinstance(starts, slice):
        return mix((sums[width:] - sums[:-width]) * powers(len(sums))[1][: len(sums) - width])
    return mix((sums[starts + width] - sums[starts]) * powers(len(sums))[1][starts])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    left = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    right = np.minimum.accumulate(rows, axis=1).ravel()
    n = len(values) - width + 1
    return np.minimum(left[:n], right[width - 1 : width - 1 + n])


def stretches(data: np.ndarray, offsets: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same characteristic string.

    Returns the start of each run's first window, the number of windows, the place of the
    string, and its hash.
    """
    found: list[tuple[np.ndarray, ...]] = []
    for low in range(0, len(data) - depth + 1, BLOCK):
        block = data[low : low + BLOCK + depth - 1]
        hashes = _hashes(prefix_hash(block), slice(None), _DIGIT)
        at = np.uint64(2 * BLOCK - 1)
        keys = (hashes & ~at) | np.arange(len(hashes), dtype=np.uint64)
        owner = (_sliding_minimum(keys, depth - _DIGIT + 1) & at).astype(np.int64)
        for end in offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, low + len(owner) + depth)] - low:
            owner[max(0, end - depth + 1) : max(0, end)] = -1
        begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        counts = np.diff(np.r_[begins, len(owner)])
        used = owner[begins] >= 0
        begins, counts = begins[used], counts[used]
        found.append((begins + low, counts, owner[begins] + low, hashes[owner[begins]]))
    if not found:
        return (*(np.empty(0, np.int64) for _ in range(3)), np.empty(0, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*found))


def equal_windows(data: np.ndarray, starts: np.ndarray, depth: int, digit: int = 50) -> np.ndarray:
    """Radix sort of the suffixes at ``starts`` to ``depth`` bytes: whether each has an equal.

    Each pass sorts what is left by the next ``digit`` bytes within the groups so far.
    """
    alive, group = np.arange(len(starts)), np.zeros(len(starts), np.uint64)
    sums = prefix_hash(data)
    for at in range(0, depth, digit):
        keys = mix(group + _hashes(sums, starts[alive] + at, min(digit, depth - at)))
        order = np.argsort(keys)
        keys = keys[order]
        same = keys[1:] == keys[:-1]
        stay = (np.r_[False, same] | np.r_[same, False])[: len(keys)]
        alive, group = alive[order[stay]], keys[stay]
    found = np.zeros(len(starts), bool)
    found[alive] = True
    return found


def _runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending places as first places and lengths of runs."""
    begins = np.flatnonzero(np.r_[True, np.diff(places) != 1][: len(places)])
    return places[begins], np.diff(np.r_[begins, len(places)])


def _expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as often as its count says."""
    return np.repeat(starts - np.r_[0, np.cumsum(counts)[:-1]][: len(starts)], counts) + np.arange(counts.sum())


def repeated_strings(docs: DataFrame, depth: int = 200, id_col: str = "doc_id", text_col: str = "text",
                     group_size: int = matching.GROUP_VALUES) -> DataFrame:
    """``id, starts, ends, n``: the byte spans of each document covered by repeated strings."""
    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(_NO_ID))).alias("id"),
                         F.col(text_col).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Any string with a great share of all stretches has it in some slice.
        for _, part in matching.slices(batches):
            hashes = stretches(*text_bytes(part["text"]), depth)[3]
            values, n = np.unique(hashes, return_counts=True)
            many = n >= max(2, _COMMON * len(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(np.r_[values[many].view(np.int64), 0]), pa.array(np.r_[n[many], 0]),
                                              pa.array(np.r_[n[many] * 0, len(hashes)])], ["string", "n", "total"])

    counted = source.select("text").mapInArrow(count, "string long, n long, total long").groupBy("string") \
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    total = counted.agg(F.sum("total")).first()[0] or 0
    # At most 1 / _COMMON strings pass.
    common = np.sort(np.array([r["string"] for r in counted.where(F.col("n") > max(100, _COMMON * total)).collect()],
                              np.int64).view(np.uint64))
    groups = np.uint64(max(1, total * (depth // 2) // 4 // group_size))

    def send_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in matching.slices(batches):
            data, offsets = text_bytes(part["text"])
            starts, counts, places, hashes = stretches(data, offsets, depth)
            marks = ((starts << _BITS) + counts << _BITS) + places - starts
            found = matching.repeated(hashes) | np.isin(hashes, common)
            sent = np.zeros(len(hashes), bool)
            sent[np.unique(hashes, return_index=True)[1]] = True
            yield matching.pack(number, part["id"].to_numpy(), offsets[:-1] << 2 * _BITS, marks, hashes,
                                (hashes % groups).astype(np.int64), found, sent & ~np.isin(hashes, common))

    shared = matching.by_document(
        matching.compare(source.mapInArrow(send_strings, matching.PACKED), lambda values, _: matching.repeated(values)), 0)

    def send_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in matching.slices(batches):
            yield from _pack_text(number, part, depth, common, groups)

    packed = source.join(shared.select("id", F.col("starts").alias("marks")), "id").mapInArrow(send_text, _TEXT_ROWS)
    answers = packed.groupBy("part").applyInArrow(lambda table: _sort_group(table, depth), matching.ANSWERS)
    return matching.by_document(answers, depth)


_TEXT_ROWS = ("part long, slice long, ids binary, firsts binary, starts binary, counts binary, text binary, "
              "places binary, values binary, known binary, known_counts binary")


def _pack_text(number: int, part: pa.RecordBatch, depth: int, common: np.ndarray, groups: np.uint64) -> Iterator[pa.RecordBatch]:
    """Stretches of a slice by group: their text, or the windows' hashes for common strings."""
    data, offsets = text_bytes(part["text"])
    lists = part["marks"]
    marks = lists.flatten().to_numpy()
    docs = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
    low = (1 << _BITS) - 1
    starts, counts, places = (marks >> 2 * _BITS) + offsets[docs], marks >> _BITS & low, marks & low
    order = np.argsort(starts)
    starts, counts, docs, places = starts[order], counts[order], docs[order], (places + starts)[order]
    # Hash stretch by stretch in a gathered copy, so that long texts need no long powers.
    seen: dict[bytes, int] = {}
    known, sent = np.zeros(len(starts), bool), np.ones(len(starts), bool)
    texts, strings = [], []
    raw = data.tobytes()
    for i, (start, n, place) in enumerate(zip(starts.tolist(), counts.tolist(), places.tolist())):
        text = raw[start : start + n - 1 + depth]
        texts.append(text)
        strings.append(raw[place : place + _DIGIT])
        if (first := seen.setdefault(text, i)) != i:
            known[first] = known[i] = True
            sent[i] = False
    joined = np.frombuffer(b"".join(strings), np.uint8)
    hashes = np.concatenate([_hashes(prefix_hash(x), np.arange(0, len(x), _DIGIT), _DIGIT)
                             for x in np.split(joined, range(BLOCK, len(joined), BLOCK))]) if len(joined) else np.empty(0, np.uint64)
    is_common = np.isin(hashes, common)
    parts = (hashes % groups).astype(np.int64)

    # Windows of common strings travel as hashes, each distinct one once a slice.
    window_places, window_hashes = [], []
    for i in np.flatnonzero(is_common & sent):
        sums = prefix_hash(np.frombuffer(texts[i], np.uint8))
        window_hashes.append(_hashes(sums, np.arange(counts[i]), depth))
        window_places.append(starts[i] + np.arange(counts[i]))
    windows = np.concatenate(window_hashes or [np.empty(0, np.uint64)])
    at = np.concatenate(window_places or [np.empty(0, np.int64)])
    twice = matching.repeated(windows)
    one = np.zeros(len(windows), bool)
    one[np.unique(windows, return_index=True)[1]] = True
    window_parts = (windows % groups).astype(np.int64)

    stretch = sent & ~is_common
    known_starts, known_counts = np.r_[starts[known], at[twice]], np.r_[counts[known], np.ones(twice.sum(), np.int64)]
    known_parts = np.r_[parts[known], window_parts[twice]]
    ids = part["id"].to_numpy()
    rows = []
    for group in np.unique(np.r_[parts[stretch], window_parts[one], known_parts]):
        own, own_windows, own_known = (np.flatnonzero(x) for x in
                                       (stretch & (parts == group), one & (window_parts == group), known_parts == group))
        used = np.unique(np.searchsorted(offsets, np.r_[starts[own], at[own_windows], known_starts[own_known]], "right") - 1)
        rows.append((int(group), number, matching.dump(ids[used]), matching.dump(offsets[used]), matching.dump(starts[own]),
                     matching.dump(counts[own]), b"".join(texts[i] for i in own), matching.dump(at[own_windows]),
                     windows[own_windows].tobytes(), matching.dump(known_starts[own_known]),
                     matching.dump(known_counts[own_known])))
    names = [x.split()[0] for x in _TEXT_ROWS.split(", ")]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i < 2 else pa.binary())
                                          for i, c in enumerate(zip(*rows))], names)


def _sort_group(table: pa.Table, depth: int) -> pa.Table:
    """Order the suffixes of one group; runs of repeated windows return by slice."""
    rows = table.to_pylist()
    starts, counts, places = ([matching.load(r[c]) for r in rows] for c in ("starts", "counts", "places"))
    all_counts = np.concatenate(counts)
    sizes = all_counts - 1 + depth
    text = np.frombuffer(b"".join(r["text"] for r in rows), np.uint8)
    found = equal_windows(text, _expand(np.r_[0, np.cumsum(sizes)[:-1]][: len(sizes)], all_counts), depth)
    hashed = matching.repeated(np.concatenate([np.frombuffer(r["values"], np.uint64) for r in rows]))
    answers, at, at_hashed = [], 0, 0
    for row, start, count, place in zip(rows, starts, counts, places):
        n = int(count.sum())
        sorted_runs = _runs(_expand(start, count)[found[at : at + n]])
        single = place[hashed[at_hashed : at_hashed + len(place)]]
        at, at_hashed = at + n, at_hashed + len(place)
        answers.append((matching.dump(np.r_[sorted_runs[0], single, matching.load(row["known"])]),
                        matching.dump(np.r_[sorted_runs[1], np.ones(len(single), np.int64), matching.load(row["known_counts"])])))
    return pa.table({"slice": table["slice"], "ids": table["ids"], "firsts": table["firsts"],
                     "found": pa.array([a for a, _ in answers], pa.binary()),
                     "lengths": pa.array([b for _, b in answers], pa.binary())})


def remove_strings(docs: DataFrame, strings: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_removed, n_spans, kept``: each text's UTF-8 bytes without the spans."""
    source = docs.select(F.col(id_col).alias("key"), F.coalesce(F.col(id_col).cast("long"), F.lit(int(_NO_ID))).alias("id"),
                         F.col(text_col).cast("string").alias("text"))
    joined = source.join(strings.select("id", "starts", "ends"), "id", "left").select("key", "text", "starts", "ends")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, batch in matching.slices(batches):
            total, spans, kept = [], [], []
            for text, starts, ends in zip(batch["text"].cast(pa.binary()), batch["starts"], batch["ends"]):
                text, starts, ends = text.as_py() or b"", starts.as_py() or [], ends.as_py() or []
                total.append(len(text))
                spans.append(len(starts))
                kept.append(b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])))
            removed = [n - len(k) for n, k in zip(total, kept)]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], *(pa.array(x, pa.int64()) for x in (total, removed, spans)), pa.array(kept, pa.binary())],
                ["key", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(cut, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary") \
        .withColumnRenamed("key", id_col)
