"""Packing tokenised documents into fixed-length training sequences.

Documents become token pieces of at most ``capacity`` tokens, and pieces are packed into
as few sequences as possible. Which pieces share a sequence depends on their lengths
alone, so the packing is planned on the histogram of lengths, which has at most
``capacity`` entries however many documents there are. The plan is a list of layouts
(lengths that share a sequence) with repeat counts; pieces then take their places in
parallel, each by its rank among the pieces of all lengths.

A layout starts with the longest length left. The gap is looked up as an exact complement:
one length, or a pair or triple of lengths, that sums to it and is still available. Where
there is none, the longest piece that fits goes in and the search goes on with the rest of
the gap (best fit).

Null and empty texts are pieces of one token, the end token. Repeated rows are packed each
on their own. Further columns of the input are ignored. An empty table gives an empty one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridflow.llm import matching
from gridflow.session import fresh_dir


#: Rows of three numbers that are sent to every task. With more, the pieces move instead.
SENT_ROWS = 500_000


class WordIds(dict):
    """Token ids of space-free strings as little-endian bytes, encoded when first seen.

    White space separates tokens, so a text's ids are those of its words in a row. Frequent
    words recur soon, while most different words are rare. So when the memory is full it starts
    anew, and words that return are taken from the one before. Every worker process has its own.
    """

    def __init__(self, tokenizer: str, size: int = 150_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.size, self.earlier = Tokenizer.from_str(tokenizer), size, {}
        # Most tokenizers pass a word of small letters to their model as it is; to go there directly takes a fraction of the time.
        before, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        as_is = (before is None or before.normalize_str(ascii_lowercase) == ascii_lowercase) and \
            (parts is None or [part for part, _ in parts.pre_tokenize_str(ascii_lowercase)] == [ascii_lowercase]) and \
            not any(token.content.isalpha() for token in self.tokenizer.get_added_tokens_decoder().values())
        self.model = self.tokenizer.model if as_is else None

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.size:
            self.earlier = dict(self)
            self.clear()
        found = self.earlier.get(word)
        # Letters are tokenised apart from punctuation and in lower case, so a word's forms share their ids.
        if found is not None:
            pass
        elif word[-1:] in (",", ".") and word[-2:-1].isalpha():
            found = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and word.isalpha() and not word.islower():
            found = self[word.lower()]
        elif self.model is not None and word.isascii() and word.isalpha():
            found = np.array([token.id for token in self.model.tokenize(word)], "<u4").tobytes()
        else:
            found = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) < 100:
            self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """The memory of a worker process, which later tasks find filled."""
    return WordIds(tokenizer)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_token: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, piece, start, length, ids, task, nth`` of each document's pieces.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers, which
    ``numpy.frombuffer(ids, "<u4")`` reads. ``nth`` numbers the pieces of each length that one
    ``task`` made, from which ``pack`` gives every piece its place.
    The tokenizer must drop white space and fold case, and part words at white space and punctuation. Its file is read here and sent
    with the tasks, so executors need no copy.
    """
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([end_token], "<u4").tobytes()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, made, task = word_ids(tokenizer), Counter(), TaskContext.get().partitionId()
        for _, batch in matching.slices(batches):
            rows, piece, start, length, parts, nth = [], [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                ids = memory.encode(text.as_py()) + end
                for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append(row)
                    piece.append(number)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    parts.append(part)
                    nth.append(made[length[-1]])
                    made[length[-1]] += 1
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length)), pa.array(parts, pa.binary()),
                 pa.array([task] * len(rows), pa.int32()), pa.array(nth, pa.int64())],
                ["id", "piece", "start", "length", "ids", "task", "nth"])

    schema = T.StructType([T.StructField("id", source.schema["id"].dataType),
                           T.StructField("piece", T.IntegerType())]
                          + [T.StructField(c, T.LongType()) for c in ("start", "length")]
                          + [T.StructField("ids", T.BinaryType()), T.StructField("task", T.IntegerType()), T.StructField("nth", T.LongType())])
    return source.mapInArrow(pieces, schema).withColumnRenamed("id", id_col)


class Complements:
    """Finds available lengths that sum exactly to a gap.

    ``left`` has the number of pieces left of each length. A gap's last answer is kept and
    used again while the lengths in it are still available.
    """

    def __init__(self, left: np.ndarray):
        self.left = left
        self.known: dict[int, tuple[int, ...]] = {}

    def _available(self, lengths: tuple[int, ...]) -> bool:
        return all(self.left[length] >= n for length, n in Counter(lengths).items())

    def _pair(self, total: int) -> tuple[int, ...]:
        low = self.left[1 : total // 2 + 1]
        high = self.left[total - 1 : total - total // 2 - 1 : -1]
        both = (low > 0) & (high > 0)
        if total % 2 == 0 and len(both) and self.left[total // 2] < 2:
            both[-1] = False
        at = int(both.argmax()) if both.any() else -1
        return (total - at - 1, at + 1) if at >= 0 else ()

    def find(self, gap: int) -> tuple[int, ...]:
        """One, two or three lengths that fill ``gap``, or nothing."""
        if self.left[gap]:
            return (gap,)
        if (known := self.known.get(gap)) and self._available(known):
            return known
        found = self._pair(gap)
        if not found:
            for longest in np.flatnonzero(self.left[:gap])[::-1]:
                if 3 * longest < gap:
                    break
                self.left[longest] -= 1
                rest = self._pair(gap - int(longest))
                self.left[longest] += 1
                if rest:
                    found = (int(longest), *rest)
                    break
        if found:
            self.known[gap] = found
        return found


def plan_layouts(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Layouts and how many sequences use each, for ``counts`` pieces of each length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    complements, layouts = Complements(left), []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            layout, gap = [], capacity
            fill: tuple[int, ...] = (longest,)
            while fill:
                layout += fill
                gap -= sum(fill)
                for length in fill:
                    left[length] -= 1
                fill = complements.find(gap) if gap else ()
                if gap and not fill and len(fits := np.flatnonzero(left[: gap + 1])):
                    fill = (int(fits[-1]),)
            used = Counter(layout)
            more = min(int(left[length]) // n for length, n in used.items())
            for length, n in used.items():
                left[length] -= more * n
            layouts.append((layout, more + 1))
    return layouts


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give the pieces of ``token_pieces`` a ``sequence_id`` and an ``offset`` in it.

    The pieces are written to the shared folder once, token ids included. Those of one length
    rank by task and then by their number there, so a small table of how many each task made
    is all that a piece needs to know its place. It is sent to all tasks while it is small. The plan maps places to sequences. Token ids
    hardly shrink under a codec that only looks for repeats, so the table uses zstd.
    """
    spark = pieces.sparkSession
    path = fresh_dir(spark, "pieces")
    pieces.write.parquet(path, compression="zstd")
    pieces = spark.read.schema(pieces.schema).parquet(path)
    made = pieces.groupBy("task", "length").agg(F.count("*").alias("made"))
    lengths = made.groupBy("length").agg(F.sum("made").alias("n"), F.count("*").alias("tasks")).collect()
    counts = {r["length"]: r["n"] for r in lengths}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = made.select("task", "length", F.coalesce(F.sum("made").over(earlier), F.lit(0)).alias("before"))
    if sum(r["tasks"] for r in lengths) <= SENT_ROWS:
        before = F.broadcast(before)
    kept = pieces.columns[:-2]
    placed = pieces.join(before, ["task", "length"]).select(*kept, (F.col("before") + F.col("nth")).alias("rank"))

    firsts, total = np.zeros(capacity + 1, np.int64), 0
    for length in sorted(counts):
        firsts[length] = total
        total += counts[length]
    next_place = firsts.copy()
    slots, sequence = [], 0
    for layout, repeats in plan_layouts(counts, capacity):
        offset = 0
        for length in layout:
            slots.append((next_place[length], sequence, offset))
            next_place[length] += repeats
            offset += length
        sequence += repeats
    first, sequences, offsets = np.array(sorted(slots), np.int64).reshape(-1, 3).T

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        at = firsts[length.to_numpy()] + rank.to_numpy()
        slot = np.searchsorted(first, at, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[slot] + at - first[slot]), pa.array(offsets[slot])], ["sequence_id", "offset"])

    # Only two numbers of each piece pass through Python; its token ids do not.
    return placed.select(*kept, place("length", "rank").alias("place")).select(*kept, "place.sequence_id", "place.offset")
