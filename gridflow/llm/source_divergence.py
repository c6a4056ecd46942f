"""How the word use of each source differs from the other sources of its language.

Terms are runs of letters and non-ASCII characters; A-Z count as a-z. A language keeps the
terms that enough of its documents have. Each source gives every kept term a share of
``SCALE``, smoothed so that absent terms get one too, and two sources differ by the sum of
the differences of their shares. All arithmetic is in whole numbers.

Most terms are rare, so the counts of two sources are alike almost everywhere. Terms are
dealt to blocks, and each block holds a segment tree of counts for every source, the most
frequent terms first. Equal subtrees are one shared node, within a source and between
sources. Two trees are walked together from their roots, and a pair of nodes that occurs in
many places is priced once and multiplied. What the blocks find is added up.

Null texts, languages and sources are read as empty. A source without terms has a count of 0
for all of them. Repeated rows count each time; further columns are ignored. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.session import fresh_dir

#: Shares are whole parts of this.
SCALE = 1_000_000_000
#: Counts that a block holds for all its sources together.
BLOCK_COUNTS = 1 << 21
#: Sources whose distances one task looks for; the tasks of a block share the others.
SOURCES_AT_ONCE = 256
#: Distinct terms that a task remembers before it passes them on.
REMEMBERED = 1_000_000

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source."""
    words: dict[tuple[str, str], Counter] = defaultdict(Counter)
    docs: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in words.items():
            n = len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang, pa.string()), n), pa.repeat(pa.scalar(source, pa.string()), n),
                 pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(list(found.values()), pa.int64()),
                 pa.array([docs[lang, source][term] for term in found], pa.int64())],
                ["lang", "source", "term", "n", "docs"])

    held = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            own, found = text.as_py().encode().translate(_FOLD).split(), words[lang, source]
            held -= len(found)
            found.update(own)
            held += len(found)
            docs[lang, source].update(set(own))
            if held > REMEMBERED:
                yield from counted()
                words.clear()
                docs.clear()
                held = 0
    yield from counted()


def shares(counts: np.ndarray, size: int, prior: int) -> np.ndarray:
    """``1 + SCALE * (counts + prior) // size`` without overflow: long division by thousands."""
    rest, found = counts + prior, np.zeros(len(counts), np.int64)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // size
        rest %= size
    return found + 1


class SegmentTrees:
    """One segment tree over the columns of ``counts`` for each of its rows, with shared nodes.

    ``values`` holds the distinct counts at the leaves and ``levels`` the left and right
    children of each node, from the leaves up. Columns are padded to a power of two with -1.
    """

    def __init__(self, counts: np.ndarray):
        rows, columns = counts.shape
        width = 1 << max(0, columns - 1).bit_length()
        self.values, nodes = np.unique(np.pad(counts, ((0, 0), (0, width - columns)), constant_values=-1), return_inverse=True)
        nodes = nodes.reshape(rows, width)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while nodes.shape[1] > 1:
            base = int(nodes.max()) + 1
            pairs, parents = np.unique(nodes[:, ::2] * base + nodes[:, 1::2], return_inverse=True)
            self.levels.append((pairs // base, pairs % base))
            nodes = parents.reshape(rows, -1)
        self.roots = nodes[:, 0]

    def leaf_pairs(self, one: int, others: np.ndarray) -> tuple[np.ndarray, ...]:
        """The pairs of leaves of tree ``one`` and each of ``others``, and how often each occurs."""
        tree, x, y = np.arange(len(others)), np.full(len(others), self.roots[one]), self.roots[others]
        times = np.ones(len(others), np.int64)
        for left, right in reversed(self.levels):
            x, y, tree = np.r_[left[x], right[x]], np.r_[left[y], right[y]], np.r_[tree, tree]
            base = int(max(x.max(), y.max())) + 1
            pair = (tree * base + x) * base + y
            order = np.argsort(pair)
            first = np.flatnonzero(np.r_[True, np.diff(pair[order]) != 0])
            times = np.add.reduceat(np.r_[times, times][order], first)
            x, y, tree = (part[order[first]] for part in (x, y, tree))
        return tree, x, y, times


def tree_distances(trees: SegmentTrees, sizes: np.ndarray, prior: int, low: int, high: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each tree from ``low`` to ``high`` its distance to every later one, by their shares."""
    priced = np.array([np.where(trees.values < 0, 0, shares(np.maximum(trees.values, 0), int(size), prior)) for size in sizes])
    for one in range(low, min(high, len(sizes))):
        others = np.arange(one + 1, len(sizes))
        if len(others):
            tree, x, y, times = trees.leaf_pairs(one, others)
            found = np.zeros(len(others), np.int64)
            np.add.at(found, tree, times * np.abs(priced[one, x] - priced[others[tree], y]))
            yield one, found


def _share(n: str, size: str, prior: int) -> Column:
    return F.expr(f"1 + {SCALE} * cast({n} + {prior} as decimal(20, 0)) div cast({size} as decimal(20, 0))")


def source_divergence(docs: DataFrame, least_docs: int = 30, prior: int = 5, top_terms: int = 50, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart, the greatest value first.

    In part ``pair`` the items are the other sources of the language, with their distance. In
    part ``term`` they are the terms that the source uses more than its language does, with
    the difference of the shares, up to rank ``top_terms``.
    """
    spark = docs.sparkSession
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    source = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
    path = fresh_dir(spark, "term-counts")
    source.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long") \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).write.parquet(path)
    counted = spark.read.schema("lang string, source string, term string, n long, docs long").parquet(path)
    kept = counted.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs")) \
        .where(F.col("docs") >= least_docs).drop("docs")
    path = fresh_dir(spark, "kept-terms")
    counted.drop("docs").join(kept, ["lang", "term"]).write.parquet(path)
    terms = spark.read.schema("lang string, term string, source string, n long, total long").parquet(path)

    langs = terms.groupBy("lang", "term").agg(F.max("total").alias("total")) \
        .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_n"))
    groups = source.groupBy("lang", "source").agg(F.lit(0).alias("n")) \
        .unionByName(terms.groupBy("lang", "source").agg(F.sum("n").alias("n"))) \
        .groupBy("lang", "source").agg(F.sum("n").alias("n")).join(langs, "lang", "left") \
        .select("lang", "source", (F.col("n") + prior * F.coalesce("terms", F.lit(0))).alias("size"),
                (F.col("lang_n") + prior * F.col("terms")).alias("lang_size"), F.coalesce("terms", F.lit(0)).alias("terms"))
    path = fresh_dir(spark, "sources")
    groups.write.parquet(path)
    groups = spark.read.schema(groups.schema).parquet(path)
    most_terms, most_sources = groups.groupBy("lang").agg(F.max("terms").alias("t"), F.count("*").alias("s")) \
        .agg(F.coalesce(F.max("t"), F.lit(0)), F.coalesce(F.max("s"), F.lit(0))).first()
    blocks = 1 + most_terms * most_sources // BLOCK_COUNTS
    parts = 1 + (most_sources - 1) // SOURCES_AT_ONCE if most_sources else 1

    def compare(key: tuple, counts: pa.Table, sources: pa.Table) -> pa.Table:
        lang, _, part = (k.as_py() for k in key)
        sources = sources.sort_by("source")
        names = sources["source"].to_pylist()
        place = {name: i for i, name in enumerate(names)}
        columns: dict[str, int] = {}
        for term in counts.sort_by([("total", "descending"), ("term", "ascending")])["term"].to_pylist():
            columns.setdefault(term, len(columns))
        table = np.zeros((len(names), len(columns)), np.int64)
        table[[place[s] for s in counts["source"].to_pylist()], [columns[t] for t in counts["term"].to_pylist()]] = counts["n"].to_numpy()
        found: tuple[list, list, list] = ([], [], [])
        low = part * SOURCES_AT_ONCE
        if columns:
            distances = tree_distances(SegmentTrees(table), sources["size"].to_numpy(), prior, low, low + SOURCES_AT_ONCE)
        else:
            distances = ((i, np.zeros(len(names) - i - 1, np.int64)) for i in range(low, min(low + SOURCES_AT_ONCE, len(names))))
        for one, values in distances:
            for column, more in zip(found, ([names[one]] * len(values), names[one + 1 :], values.tolist())):
                column.extend(more)
        return pa.table({"lang": pa.array([lang] * len(found[0]), pa.string()), "source": pa.array(found[0], pa.string()),
                         "item": pa.array(found[1], pa.string()), "value": pa.array(found[2], pa.int64())})

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["lang", "block", "part"]
    dealt = terms.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")).withColumn("part", every(parts))
    present = groups.select("lang", "source", "size", every(blocks).alias("block")).withColumn("part", every(parts))
    halves = dealt.groupBy(*keys).cogroup(present.groupBy(*keys)) \
        .applyInArrow(compare, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = halves.select("lang", F.inline(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))),
                          "value").select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    above = terms.where("n > 0").join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (_share("n", "size", prior) - _share("total", "lang_size", prior)).alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda frame: frame.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(above).where(F.col("rank") <= top_terms))


#: The same for the table ``documents``, with every source's count of every kept term written out.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
t AS (SELECT row, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
kept AS (SELECT lang, term FROM t GROUP BY lang, term HAVING count(DISTINCT row) >= 30),
counts AS (SELECT lang, source, term, count(*) AS n FROM t GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM d),
every AS (SELECT lang, source, term, coalesce(n, 0) AS n FROM groups JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)),
p AS (SELECT lang, source, term, n, 1 + (1000000000 * (n + 5)::HUGEINT) // (sum(n) OVER w + 5 * count(*) OVER w)::HUGEINT AS p
      FROM every WINDOW w AS (PARTITION BY lang, source)),
q AS (SELECT lang, term, 1 + (1000000000 * (n + 5)::HUGEINT) // (sum(n) OVER w + 5 * count(*) OVER w)::HUGEINT AS q
      FROM (SELECT lang, term, sum(n) AS n FROM every GROUP BY lang, term) WINDOW w AS (PARTITION BY lang)),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN p x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN p y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL),
terms AS (SELECT lang, source, term AS item, p - q AS value FROM p JOIN q USING (lang, term) WHERE n > 0 AND p > q),
ranked AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs UNION ALL SELECT lang, source, 'term', item, value FROM terms)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
  CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM ranked QUALIFY part = 'pair' OR rank <= 50
"""
