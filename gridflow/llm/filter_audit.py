"""What a chain of quality filters removes, for every order in which the filters can run.

A document can fail several filters, so how many documents a filter removes depends on those
before it. The audit looks at each document once, notes which filters it fails, and counts
documents by the combination of failures. Every order's steps follow from these counts.

Each document gets a bit for every filter that it fails:

* ``A``: fewer than ``least_words`` words (runs of characters other than ASCII white space);
* ``B``: too few different words;
* ``C``: too many capital letters A-Z;
* ``D``: a character of program code or markup;
* ``E``: the text of a document with a smaller id. A semi join on the text's hash, the text
  itself and the smaller id finds these. Only texts whose hash occurs more than once take
  part, and each stands on the other side once, with its smallest id, however many copies
  there are. A text with very many copies is spread over several tasks.

A null text is empty, and a null source has the name ''. Documents that share an id count as
one, which fails what any of them fails. Documents without an id are left out. Documents
without a label are neither good nor toxic. Further columns are ignored. An empty table gives
an empty result.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
_SPACE = r"[\x20\x09-\x0D]+"
#: Copies of one text that a task of the semi join should get at most.
COPIES_AT_ONCE = 10_000


def _bits(text: Column, least_words: int) -> Column:
    """The bits of filters A to D."""
    words = F.array_remove(F.split(text, _SPACE), "")
    n = F.size(words)
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [n < least_words, 100 * F.size(F.array_distinct(words)) < 50 * n, 100 * capitals > 2 * F.length(text),
             text.rlike(r"[#$%&*|]")]
    return sum((F.when(fail, F.lit(1 << i)).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))


def repeated_texts(docs: DataFrame) -> DataFrame:
    """The ids of ``id, text`` rows whose text a smaller id has too."""
    hashed = docs.withColumn("hash", F.xxhash64("text"))
    often = hashed.groupBy("hash").agg(F.count("*").alias("copies")).where("copies > 1") \
        .select("hash", F.ceil(F.col("copies") / COPIES_AT_ONCE).cast("int").alias("parts"))
    copies = hashed.join(often, "hash")
    first = copies.groupBy("hash", "parts", "text").agg(F.min("id").alias("first")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select("hash", "part", "text", "first")
    copies = copies.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    same = [copies[c] == first[c] for c in ("hash", "part", "text")]
    return copies.join(first, [*same, first["first"] < copies["id"]], "left_semi").select("id")


def failure_counts(docs: DataFrame, labels: DataFrame, least_words: int = 200, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """``part, bits, n, good, toxic``: documents of each source by the filters that they fail."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), text(text_col).alias("text"), text(source_col).alias("part"))
    none, no_part = F.lit(0), F.lit(None).cast("string")

    def marks(of: DataFrame, key: str = "id", part: Column = no_part, bits: Column = none, good: Column = none, toxic: Column = none) -> DataFrame:
        return of.select(F.col(key).alias("id"), part.alias("part"), bits.alias("bits"), good.alias("good"), toxic.alias("toxic"))

    is_one = lambda c: F.coalesce((F.col(c) == 1).cast("int"), none)
    marked = marks(docs, part=F.col("part"), bits=_bits(F.col("text"), least_words)) \
        .unionByName(marks(repeated_texts(docs.select("id", "text")), bits=F.lit(1 << 4))) \
        .unionByName(marks(labels, id_col, good=is_one("quality"), toxic=is_one("toxic")))
    return marked.groupBy("id").agg(F.max("part").alias("part"), F.bit_or("bits").alias("bits"), F.max("good").alias("good"),
                                    F.max("toxic").alias("toxic")) \
        .where("part is not null").groupBy("part", "bits") \
        .agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))


def filter_interactions(counts: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, from ``failure_counts``.

    ``kept`` documents are left after the step, ``removed`` ones go in it and ``redundant``
    ones fail its filter but went earlier. ``unique_fails`` fail its filter alone.
    ``good_lost`` and ``toxic_lost`` are removed here. ``shapley`` is what the step's filter
    removes over all orders together.
    """
    every = range(len(FILTERS))
    steps = [F.struct(F.lit(1 << i).alias("filter"), F.lit(earlier).alias("earlier"))
             for i in every for earlier in range(1 << len(FILTERS)) if not earlier >> i & 1]
    fails = F.col("bits").bitwiseAND(F.col("filter")) != 0
    gone = F.col("bits").bitwiseAND(F.col("earlier")) != 0
    total = lambda n, when: F.sum(F.when(when, n).otherwise(0)).cast("long")
    n = F.col("n")
    # A document goes in the step of the first filter that it fails; each of them is first equally often.
    orders = len(list(permutations(every)))
    outcomes = counts.select("*", F.inline(F.array(*steps))).groupBy("part", "filter", "earlier").agg(
        total(n, ~fails & ~gone).alias("kept"), total(n, fails & ~gone).alias("removed"), total(n, fails & gone).alias("redundant"),
        total(n, fails & (F.bit_count("bits") == 1)).alias("unique_fails"),
        total(F.col("good"), fails & ~gone).alias("good_lost"), total(F.col("toxic"), fails & ~gone).alias("toxic_lost"),
        F.sum(F.when(fails, F.expr(f"n * {orders} div bit_count(bits)")).otherwise(0)).cast("long").alias("shapley"))
    places = {}
    for order in permutations(every):
        earlier = 0
        for step, i in enumerate(order, 1):
            places.setdefault((1 << i, earlier), []).append(("".join(FILTERS[k] for k in order), step))
            earlier |= 1 << i
    rows = [(bit, earlier, name, step) for (bit, earlier), found in places.items() for name, step in found]
    named = counts.sparkSession.createDataFrame(rows, "filter int, earlier int, filter_order string, step int")
    return outcomes.join(F.broadcast(named), ["filter", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


#: The same for the tables ``documents`` and ``labels``, each order's steps looked up document by document.
FILTER_INTERACTIONS_SQL = r"""
WITH d AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents),
w AS (SELECT *, list_filter(regexp_split_to_array(text, '[\x20\x09-\x0D]+'), lambda x: x <> '') AS words FROM d),
f AS (
  SELECT w.doc_id, part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
    MAP {'A': len(words) < 200, 'B': 100 * len(list_distinct(words)) < 50 * len(words),
         'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text),
         'D': regexp_matches(text, '[#$%&*|]'),
         'E': w.doc_id > min(w.doc_id) OVER (PARTITION BY text)} AS fails
  FROM w LEFT JOIN labels USING (doc_id)),
l AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM l a, l b, l c, l d, l e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
g AS (SELECT part, fails, count(*) AS n, count(*) FILTER (WHERE good) AS good, count(*) FILTER (WHERE toxic) AS toxic FROM f GROUP BY ALL),
s AS (
  SELECT part, filter_order, step, filter_order[step] AS filter, n, good, toxic, fails[filter_order[step]] AS here,
    len(list_filter(string_split(filter_order[1:step - 1], ''), lambda x: fails[x])) > 0 AS earlier,
    len(list_filter(map_values(fails), lambda x: x)) AS failures
  FROM g, orders, range(1, 6) r(step)),
r AS (
  SELECT part, filter_order, step, filter, coalesce(sum(n) FILTER (WHERE NOT here AND NOT earlier), 0) AS kept,
    coalesce(sum(n) FILTER (WHERE here AND NOT earlier), 0) AS removed, coalesce(sum(n) FILTER (WHERE here AND earlier), 0) AS redundant,
    coalesce(sum(n) FILTER (WHERE here AND failures = 1), 0) AS unique_fails,
    coalesce(sum(good) FILTER (WHERE here AND NOT earlier), 0) AS good_lost,
    coalesce(sum(toxic) FILTER (WHERE here AND NOT earlier), 0) AS toxic_lost
  FROM s GROUP BY ALL)
SELECT part, filter_order, CAST(step AS INTEGER) AS step, CAST(kept AS BIGINT) AS kept, CAST(removed AS BIGINT) AS removed,
  CAST(redundant AS BIGINT) AS redundant, CAST(unique_fails AS BIGINT) AS unique_fails, CAST(good_lost AS BIGINT) AS good_lost,
  CAST(toxic_lost AS BIGINT) AS toxic_lost, CAST(sum(removed) OVER (PARTITION BY part, filter) AS BIGINT) AS shapley
FROM r
"""
