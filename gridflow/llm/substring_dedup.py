"""Removing word passages that an earlier document already has.

A word is removed when it lies in a window of ``width`` words that also starts in a document
with a smaller id. The windows are the first ``width`` words of the suffixes that start at
each word, so the repeats are the deep nodes of the suffix tree over all texts: two suffixes
that share ``width`` words meet at a node of that depth or more.

The tree is never built whole. Suffixes are first counted by a short prefix of two words.
Prefixes are then combined into groups that fit in memory, and a prefix with too many
suffixes is lengthened, which splits it into several groups. Each group's subtree is kept as its
sorted leaves; leaves that agree to the threshold depth form a deep node, and every leaf but
those of its smallest document gives a removed window. Neighbouring windows join to
maximal repeats.

Null texts have no words. Texts shorter than a window lose nothing. An id stands for one text:
rows that repeat an id are taken as copies of it and change nothing for one another. Rows
without an id count as the last document. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm import matching
from gridflow.llm.hashing import text_bytes, window_hashes, words

_PREFIX_WORDS = 2
_PREFIXES = 4096
_LAST = np.iinfo(np.int64).max


def _suffixes(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    """Each row's first word, and of each full window: start word, hash of its prefix, hash."""
    hashes, _, _, first = words(*text_bytes(batch["text"]))
    windows = window_hashes(hashes, width)
    room = np.repeat(first[1:], np.diff(first))[: len(windows)]
    starts = np.flatnonzero(np.arange(len(windows)) + width <= room)
    prefixes = window_hashes(hashes, min(_PREFIX_WORDS, width))[starts]
    return first, starts, (prefixes % np.uint64(_PREFIXES)).astype(np.int64), windows[starts]


def _groups(counts: dict[int, int], limit: int) -> tuple[np.ndarray, np.ndarray]:
    """For each prefix the first of its groups and how many it has."""
    first, parts = np.zeros(_PREFIXES, np.int64), np.ones(_PREFIXES, np.int64)
    group, filled = 0, 0
    for prefix in range(_PREFIXES):
        n = counts.get(prefix, 0)
        if filled and filled + n > limit:
            group, filled = group + 1, 0
        first[prefix], parts[prefix] = group, max(1, -(-n // limit))
        filled += n
        if n > limit:
            group, filled = group + int(parts[prefix]), 0
    return first, parts


def repeated_passages(docs: DataFrame, width: int = 13, id_col: str = "doc_id", text_col: str = "text",
                      group_size: int = matching.GROUP_VALUES) -> DataFrame:
    """``id, starts, ends, n``: the word spans of each document that an earlier one has.

    ``id_col`` holds whole numbers. Documents that lose nothing have no row.
    """
    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(_LAST))).alias("id"),
                         F.col(text_col).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_PREFIXES, np.int64)
        for _, part in matching.slices(batches):
            total += np.bincount(_suffixes(part, width)[2], minlength=_PREFIXES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_PREFIXES)), pa.array(total)], ["prefix", "n"])

    counts = source.select("text").mapInArrow(count, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
    first_group, parts = _groups({r["prefix"]: r["n"] for r in counts.collect()}, group_size)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in matching.slices(batches):
            first, starts, prefixes, windows = _suffixes(part, width)
            ids = part["id"].to_numpy()
            docs_of = np.searchsorted(first, starts, "right") - 1
            found = matching.later(windows, ids[docs_of])
            group = first_group[prefixes] + (windows % parts[prefixes].astype(np.uint64)).astype(np.int64)
            yield matching.pack(number, ids, first[:-1], starts, windows, group, found, ~found)

    answers = matching.compare(source.mapInArrow(send, matching.PACKED), matching.later)
    return matching.by_document(answers, width)


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_removed, kept``: each text's words without the passages, one space apart."""
    source = docs.select(F.col(id_col).alias("key"), F.coalesce(F.col(id_col).cast("long"), F.lit(int(_LAST))).alias("id"),
                         F.col(text_col).cast("string").alias("text"))
    joined = source.join(passages.select("id", "starts", "ends"), "id", "left").select("key", "text", "starts", "ends")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, batch in matching.slices(batches):
            total, removed, kept = [], [], []
            texts = batch["text"].cast(pa.binary())
            for text, starts, ends in zip(texts, batch["starts"], batch["ends"]):
                found = (text.as_py() or b"").split()
                total.append(len(found))
                for low, high in zip(reversed(starts.as_py() or ()), reversed(ends.as_py() or ())):
                    del found[low:high]
                removed.append(total[-1] - len(found))
                kept.append(b" ".join(found))
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["key", "n_words", "n_removed", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(cut, f"key {kind}, n_words long, n_removed long, kept string") \
        .withColumnRenamed("key", id_col)
