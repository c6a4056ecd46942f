"""Column profiling over whole tables.

Every statistic takes a fixed number of passes over a table, however many
columns it has:

* null shares, min/max, mean, standard deviation, approximate distinct counts
  and approximate quantiles come from one wide ``agg`` per table (each a
  mergeable partial aggregate), then one ``inline`` turns the single result row
  into one row per column;
* exact distinct counts and most frequent values unpivot the table once into
  ``(column, value)`` pairs and count pairs with map-side combining;
* exact medians use the range-partitioned selection in ``quantiles``.

Missing means NULL, or NaN in a float column. Values are compared exactly; for
floats, 0.0 and -0.0 are one value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridflow.functions.exprs import FLOAT_TYPES, INTEGER_TYPES, is_missing
from gridflow.operators.quantiles import median_of_slices, ranked_slices

NUMERIC_TYPES = FLOAT_TYPES + INTEGER_TYPES + (T.DecimalType,)


def _fields(df: DataFrame) -> list[T.StructField]:
    return list(df.schema.fields)


def present_value(f: T.StructField) -> Column:
    """The column with NaN as NULL and -0.0 as 0.0 (float columns only)."""
    c = F.col(f"`{f.name}`")
    if isinstance(f.dataType, FLOAT_TYPES):
        return F.when(~F.isnan(c), F.when(c == 0, F.lit(0.0).cast(f.dataType)).otherwise(c))
    return c


def as_number(f: T.StructField) -> Column:
    """A numeric or boolean column as double, NaN as NULL."""
    c = present_value(f)
    if isinstance(f.dataType, T.BooleanType):
        return c.cast("int").cast("double")
    return c.cast("double")


def _unpivot_one_row(row_df: DataFrame, names: Sequence[str], fields: Sequence[str],
                     prefix: str = "c") -> DataFrame:
    """Turn ``c0..cN`` struct columns of a one-row frame into one row per column."""
    entries = [F.struct(F.lit(name).alias("column_name"), F.col(f"{prefix}{i}.*"))
               for i, name in enumerate(names)]
    if not entries:
        schema = "column_name string, " + ", ".join(f"{f} double" for f in fields)
        return row_df.sparkSession.createDataFrame([], schema)
    return row_df.select(F.inline(F.array(*entries)))


def null_fractions(table: str, df: DataFrame) -> DataFrame:
    """``table_name, column_name, null_fraction`` for every column (one pass); an empty table misses nothing."""
    fields = _fields(df)
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[
        F.struct(F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).alias("missing"))
        .alias(f"c{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        F.coalesce(F.try_divide(f"c{i}.missing", "__rows"), F.lit(0.0)).alias("null_fraction"))
               for i, f in enumerate(fields)]
    return row.select(F.lit(table).alias("table_name"), F.inline(F.array(*entries)))


def null_band(fraction: Column) -> Column:
    return F.when(fraction == 0, "none").when(fraction * 100 < 10, "low").otherwise("high")


def null_rates(table: str, df: DataFrame) -> DataFrame:
    """Null fraction, percentage to one decimal (half to even) and band per column."""
    fr = null_fractions(table, df)
    return fr.select("table_name", "column_name", "null_fraction",
                     F.bround(F.col("null_fraction") * 100, 1).alias("null_pct"),
                     null_band(F.col("null_fraction")).alias("band"))


def numeric_ranges(table: str, df: DataFrame) -> DataFrame:
    """Min and max (as double; booleans 0/1) of every numeric or boolean column."""
    fields = [f for f in _fields(df) if isinstance(f.dataType, NUMERIC_TYPES + (T.BooleanType,))]
    if not fields:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, min_value double, max_value double")
    row = df.agg(*[F.struct(F.min(as_number(f)).alias("min_value"),
                            F.max(as_number(f)).alias("max_value")).alias(f"c{i}")
                   for i, f in enumerate(fields)])
    out = _unpivot_one_row(row, [f.name for f in fields], ["min_value", "max_value"])
    return out.select(F.lit(table).alias("table_name"), "*")


def numeric_columns(table: str, df: DataFrame) -> DataFrame:
    """``(table_name, column_name)`` of every integer/float column."""
    names = [f.name for f in _fields(df) if isinstance(f.dataType, NUMERIC_TYPES)]
    return _all_columns(table, names, df)


def numeric_values(table: str, df: DataFrame) -> DataFrame:
    """``(table_name, column_name, value)`` for every present integer/float value."""
    fields = [f for f in _fields(df) if isinstance(f.dataType, NUMERIC_TYPES)]
    if not fields:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, value double")
    return long_numbers(df, fields).select(F.lit(table).alias("table_name"), "column_name", "value")


def summarize(columns: DataFrame, values: DataFrame, max_groups: int | None = None) -> DataFrame:
    """n, mean, sample std, min, exact median and max per column, rounded half-even to 3 decimals.

    The values are read once and counted; everything else comes from these counts, which the
    ranked selection of the medians stores anyway. ``max_groups`` bounds the number of
    (table, column) pairs, when known.
    """
    keys = ["table_name", "column_name"]
    counts = ranked_slices(values, keys, "value", max_groups=max_groups)
    n = F.sum("cnt")
    moments = counts.groupBy(*keys).agg(n.alias("n"), (F.sum(F.col("value") * F.col("cnt")) / n).alias("mean"),
                                        F.min("value").alias("min"), F.max("value").alias("max"))
    off = F.col("value") - F.col("mean")
    spreads = counts.join(moments.select(*keys, "mean"), keys).groupBy(*keys).agg(
        F.when(n > 1, F.sqrt(F.sum(off * off * F.col("cnt")) / (n - 1))).alias("std"))
    medians = median_of_slices(counts, keys, "value", max_groups)
    moments = moments.join(spreads, keys)
    joined = columns.join(moments, keys, "left").join(medians, keys, "left")
    return joined.select(*keys, F.coalesce("n", F.lit(0)).cast("long").alias("n"), _round3("mean"),
                         F.when(F.col("n") >= 2, F.bround("std", 3)).alias("std"),
                         _round3("min"), _round3("median"), _round3("max"))


def numeric_summary(table: str, df: DataFrame) -> DataFrame:
    """n, mean, sample std, min, interpolated median, max per integer/float column, to 3 decimals."""
    return summarize(numeric_columns(table, df), numeric_values(table, df),
                     len(_numeric_fields(df)))


def _numeric_fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in _fields(df) if isinstance(f.dataType, NUMERIC_TYPES)]


def _round3(c: str) -> Column:
    return F.bround(F.col(c), 3).alias(c)


def long_numbers(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """``(column_name, value)`` for the given numeric columns, missing values dropped."""
    entries = [F.struct(F.lit(f.name).alias("column_name"), as_number(f).alias("value"))
               for f in fields]
    return df.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())


def typed_value_counts(df: DataFrame) -> DataFrame:
    """``(column_name, value, l, d, cnt)``: each distinct non-missing value of each column.

    Numbers stand in ``l`` or ``d`` and keep their type, as formatting them takes longer than counting
    them; all other values stand in ``value`` as text.
    """
    entries = []
    for f in _fields(df):
        text, whole, real = _typed_slots(f)
        if isinstance(f.dataType, T.BooleanType):
            text, whole = F.col(f"`{f.name}`").cast("string"), F.lit(None).cast("long")
        entries.append(F.struct(F.lit(f.name).alias("column_name"), text.alias("value"), whole.alias("l"), real.alias("d")))
    present = F.col("value").isNotNull() | F.col("l").isNotNull() | F.col("d").isNotNull()
    return df.select(F.inline(F.array(*entries))).where(present) \
        .groupBy("column_name", "value", "l", "d").agg(F.count(F.lit(1)).alias("cnt"))


def table_value_counts(tables: dict[str, DataFrame], strings_only: bool = False) -> DataFrame:
    """``(table_name, column_name, value, cnt)`` over many tables with one grouping.

    Every table is unpivoted into ``(table, column, value)`` rows and the union
    is counted once, so the whole report costs one shuffle (map-side combined)
    however many tables and columns it covers.
    """
    parts = []
    for table, df in tables.items():
        fields = [f for f in _fields(df)
                  if not strings_only or isinstance(f.dataType, T.StringType)]
        if not fields:
            continue
        entries = [F.struct(F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"),
                            present_value(f).cast("string").alias("value")) for f in fields]
        parts.append(df.select(F.inline(F.array(*entries))))
    if not parts:
        return next(iter(tables.values())).sparkSession.createDataFrame(
            [], "table_name string, column_name string, value string, cnt bigint")
    pairs = reduce(DataFrame.unionByName, parts).where(F.col("value").isNotNull())
    return pairs.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def _all_columns(table: str, names: Sequence[str], df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([(table, n) for n in names],
                                           "table_name string, column_name string")


def _column_list(tables: dict[str, DataFrame], strings_only: bool = False) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    rows = [(t, f.name) for t, df in tables.items() for f in _fields(df)
            if not strings_only or isinstance(f.dataType, T.StringType)]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def _typed_slots(f: T.StructField) -> tuple[Column, Column, Column]:
    """A value as (text, long, double) with two slots NULL, so equal values match exactly.

    Numbers keep their own type instead of being formatted as text; floats have
    NaN as NULL and -0.0 as 0.0. Other types (dates, decimals) compare as text.
    """
    none_s, none_l, none_d = (F.lit(None).cast(t) for t in ("string", "long", "double"))
    if isinstance(f.dataType, T.StringType):
        return F.col(f"`{f.name}`"), none_l, none_d
    if isinstance(f.dataType, INTEGER_TYPES):
        return none_s, F.col(f"`{f.name}`").cast("long"), none_d
    if isinstance(f.dataType, T.BooleanType):
        return none_s, F.col(f"`{f.name}`").cast("int").cast("long"), none_d
    if isinstance(f.dataType, FLOAT_TYPES):
        return none_s, none_l, present_value(f).cast("double")
    return present_value(f).cast("string"), none_l, none_d


def distinct_counts_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact distinct non-missing values per column of every table (all-missing gives 0).

    All tables are unpivoted into one stream of typed values and grouped once:
    one shuffle, map-side combined, for the whole report.
    """
    parts = []
    for table, df in tables.items():
        entries = []
        for f in _fields(df):
            text, whole, real = _typed_slots(f)
            entries.append(F.struct(F.lit(table).alias("table_name"),
                                    F.lit(f.name).alias("column_name"), text.alias("s"),
                                    whole.alias("l"), real.alias("d")))
        if entries:
            parts.append(df.select(F.inline(F.array(*entries))))
    present = F.col("s").isNotNull() | F.col("l").isNotNull() | F.col("d").isNotNull()
    values = reduce(DataFrame.unionByName, parts).where(present)
    counted = values.distinct().groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return _column_list(tables).join(counted, ["table_name", "column_name"], "left").select(
        "table_name", "column_name",
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))


def distinct_counts(table: str, df: DataFrame) -> DataFrame:
    """Exact distinct non-missing values per column (all-missing columns give 0)."""
    return distinct_counts_of({table: df})


def top_values_of(tables: dict[str, DataFrame], width: int = 40) -> DataFrame:
    """Most frequent value of each string column of every table (ties: smallest value).

    The value is cut to ``width`` characters; a column with no value shows ``—``.
    """
    counts = table_value_counts(tables, strings_only=True)
    best = counts.groupBy("table_name", "column_name").agg(
        F.min_by(F.struct(F.col("cnt"), F.col("value")),
                 F.struct((-F.col("cnt")).alias("k"), F.col("value"))).alias("top"))
    base = _column_list(tables, strings_only=True)
    return base.join(best, ["table_name", "column_name"], "left").select(
        "table_name", "column_name",
        F.coalesce(F.substring("top.value", 1, width), F.lit("—")).alias("top_value"),
        F.coalesce(F.col("top.cnt"), F.lit(0)).cast("long").alias("top_count"))


def top_values(table: str, df: DataFrame, width: int = 40) -> DataFrame:
    """Most frequent value of each string column (ties: smallest value), cut to ``width``."""
    return top_values_of({table: df}, width)


def approx_distinct(table: str, df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per column (all-missing columns give exactly 0).

    The table is unpivoted once into ``(column, value)`` pairs and each column
    gets one mergeable sketch, so memory per task is one sketch per column
    whatever the cardinality. One aggregate with a sketch for each column would
    need no text, but its thousands of buffer fields a column take minutes.
    """
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        present_value(f).cast("string").alias("value")) for f in _fields(df)]
    pairs = df.select(F.inline(F.array(*entries)))
    counted = pairs.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    base = _all_columns(table, df.columns, df)
    return base.join(counted, "column_name", "left").select(
        "table_name", "column_name",
        F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct"))


def approx_quantiles(df: DataFrame, groups: Sequence[str], columns: Sequence[str],
                     probabilities: Sequence[float] = (0.1, 0.5, 0.9),
                     accuracy: int = 10000) -> DataFrame:
    """Per group and column: exact n and approximate quantiles (actual input values).

    With ``accuracy`` a, a returned value's rank is within n/a of the exact rank.
    """
    types = {f.name: f for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        v = as_number(types[c])
        aggs.append(F.struct(F.count(v).alias("n"),
                             F.percentile_approx(v, list(probabilities), accuracy).alias("q"))
                    .alias(f"c{i}"))
    per_group = df.groupBy(*groups).agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}.n").alias("n"),
                        F.col(f"c{i}.q").alias("q")) for i, c in enumerate(columns)]
    long = per_group.select(*groups, F.inline(F.array(*entries)))
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return long.select(*groups, "column_name", F.col("n").cast("long").alias("n"),
                       *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def type_label(data_type: T.DataType) -> str:
    """'int', 'float', 'text', or the lower-case type name."""
    if isinstance(data_type, INTEGER_TYPES):
        return "int"
    if isinstance(data_type, FLOAT_TYPES + (T.DecimalType,)):
        return "float"
    if isinstance(data_type, T.StringType):
        return "text"
    return data_type.typeName().lower()
