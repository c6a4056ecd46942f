"""Finding short benchmark items inside long documents.

A document contains an item when it has at least ``percent`` % of the item's distinct shingles
of ``width`` words. Items are partitioned by size, and each partition has MinHash sketches of
the length it needs: an item's sketch holds its shingles with the smallest hashes, so many
that a document which lacks all of them cannot contain the item. Documents are looked up by
their shingles, and the candidates are then verified by exact counts. All of it runs as
DataFrame functions.

Texts are compared in lower case. Null texts and texts with fewer than ``width`` words have
no shingles and match nothing. Repeated rows change nothing: each pair of ids is reported once.
Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.session import fresh_dir


def _shingled(table: DataFrame, id_col: str, text_col: str, name: str, width: int) -> DataFrame:
    """``name, shingles``: hashes of every text's distinct shingles."""
    words = F.array_remove(F.split(F.lower(F.col(text_col).cast("string")), r"[\x20\x09-\x0D]+"), "")

    def shingles(words: Column) -> Column:
        shingle = lambda at: F.xxhash64(*[F.get(words, at + i) for i in range(width)])
        return F.when(F.size(words) >= width, F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(words) - width), shingle)))

    # As the variable of a lambda function the words are split once, wherever Spark moves the expression.
    return table.select(F.col(id_col).alias(name), F.transform(F.array(words), shingles)[0].alias("shingles"))


def _stored(frame: DataFrame, label: str) -> DataFrame:
    """Written and read back, so that Spark knows the size when it chooses a join."""
    path = fresh_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``id_col, item_col, n_shared, n_item``: every document that contains an item."""
    items = _stored(_shingled(items, item_col, item_text_col, "item", width), "items").where("shingles is not null")
    # Sizes from 2**k on share a partition, whose sketches suit its largest item.
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1)
    length = F.floor(largest * (100 - percent) / 100).cast("int") + 1
    sketches = _stored(items.select("item", F.explode(F.slice(F.array_sort("shingles"), 1, length)).alias("shingle")), "sketches")
    shingled = _shingled(docs, id_col, text_col, "doc", width)
    candidates = _stored(shingled.select("doc", F.explode_outer("shingles").alias("shingle")).join(sketches, "shingle")
                         .select("doc", "item").distinct(), "candidates")
    own = docs.join(candidates.select(F.col("doc").alias(id_col)).distinct(), id_col, "left_semi")
    shared = F.size(F.array_intersect("shingles", "item_shingles"))
    return _shingled(own, id_col, text_col, "doc", width).join(candidates, "doc") \
        .join(items.withColumnRenamed("shingles", "item_shingles"), "item") \
        .select("doc", "item", shared.alias("n_shared"), F.size("item_shingles").alias("n_item")) \
        .where(100 * F.col("n_shared") >= percent * F.col("n_item")) \
        .groupBy("doc", "item").agg(F.max("n_shared").alias("n_shared"), F.max("n_item").alias("n_item")) \
        .withColumnsRenamed({"doc": id_col, "item": item_col})
