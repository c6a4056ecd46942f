"""Column expressions shared by the feeds, gates and profiles.

All are plain ``Column`` builders, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whitespace as Python's ``str.strip`` sees it: Unicode White_Space plus the
# four ASCII information separators (0x1C-0x1F).
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"

# A decimal number as text: optional sign, digits with optional fraction or a
# bare fraction, optional exponent, optional surrounding whitespace.
_NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Calendar date written as YYYY-MM-DD with nothing around it.
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

FLOAT_TYPES = (T.DoubleType, T.FloatType)
INTEGER_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in every float column (or the listed ones)."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, FLOAT_TYPES)}
    targets = [c for c in (columns or df.columns) if c in floats]
    if not targets:
        return df
    return df.withColumns({c: null_if_nan(c) for c in targets})


def is_missing(c: str | Column, data_type: T.DataType) -> Column:
    """NULL, or NaN in a float column."""
    c = col_of(c)
    if isinstance(data_type, FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing whitespace, Unicode-aware."""
    c = col_of(c)
    # Nearly all values begin and end with a visible ASCII character, which costs much less to see.
    clean = F.substring(c, 1, 1).between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(clean, c).otherwise(F.regexp_replace(c, _EDGE_WS, ""))


def numeric_text(c: str | Column) -> Column:
    """Read text (or a number, or a boolean) as a double; anything else is NULL.

    'NaN', 'x', '' and NULL all give NULL, booleans give 1.0/0.0.
    """
    c = col_of(c)
    text = c.cast("string")
    parsed = F.when(text.rlike(_NUMERIC_TEXT), F.trim(text).cast("double"))
    return parsed


def bool_as_double(c: str | Column) -> Column:
    """true/false as 1.0/0.0, NULL stays NULL."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(c, 1.0).otherwise(0.0)


def flag(condition: Column, as_double: bool = False) -> Column:
    """1 when the condition holds, 0 otherwise; an unknown condition counts as 0."""
    one, zero = (F.lit(1.0), F.lit(0.0)) if as_double else (F.lit(1), F.lit(0))
    return F.when(condition, one).otherwise(zero)


def equals_flag(c: str | Column, value: str) -> Column:
    """1.0 when the text equals ``value`` exactly, else 0.0 (NULL gives 0.0)."""
    return flag(col_of(c) == F.lit(value), as_double=True)


def strict_iso_date(c: str | Column) -> Column:
    """Parse 'YYYY-MM-DD' text into a date; any other text, or an impossible date, is NULL."""
    c = col_of(c)
    return F.when(c.rlike(_ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def season_from_game_id(c: str | Column = "game_id") -> Column:
    """The season is the integer before the first '_' of a game id."""
    head = F.substring_index(col_of(c), "_", 1)
    return F.when(head.rlike(r"^[0-9]+$"), head.cast("long"))


def iso_datetime(c: str | Column, zoned: bool = False) -> Column:
    """Timestamp as ISO 8601 text; six digits of fractional seconds, only when non-zero."""
    c = col_of(c)
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(c, "SSSSSS")
    frac = F.when(micros != "000000", F.concat(F.lit("."), micros)) \
        .otherwise(F.lit(""))
    text = F.concat(base, frac)
    if zoned:
        text = F.concat(text, F.date_format(c, "xxx"))
    return F.when(c.isNotNull(), text)


def sum_null_as_zero(*cols: str) -> Column:
    """Sum of columns where a missing value counts as 0."""
    total = None
    for name in cols:
        term = F.coalesce(F.col(name), F.lit(0))
        total = term if total is None else total + term
    return total


def row_fingerprint(columns: list[str]) -> Column:
    """A deterministic 64-bit hash of a row, used only to break ties reproducibly."""
    return F.xxhash64(*[F.col(c) for c in columns])
