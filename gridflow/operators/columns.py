"""Projection operators: allow-lists, deny-lists and renames.

Each builds a single ``select`` so Catalyst prunes unused columns down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns that exist, in list order."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def select_strict(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns; fail naming every absent one."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select(*columns)


def drop_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the listed columns that exist."""
    present = set(df.columns)
    return df.drop(*[c for c in columns if c in present])


def matching_columns(columns: Iterable[str], fragments: Sequence[str]) -> list[str]:
    """Column names containing any of the fragments (plain substrings)."""
    return [c for c in columns if any(f in c for f in fragments)]


def drop_matching(df: DataFrame, fragments: Sequence[str]) -> DataFrame:
    """Drop columns whose name contains any fragment (substring, not prefix or regex)."""
    return df.drop(*matching_columns(df.columns, fragments))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by map; names that are absent are ignored. Column order is kept."""
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])
