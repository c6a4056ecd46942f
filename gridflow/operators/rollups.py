"""Multi-role rollup in one pass.

A row (a play) can credit several players, each in a different role (passer,
rusher, receiver). Instead of aggregating each role separately and joining the
results (three scans, three shuffles and two outer joins), every row is expanded
to at most one entry per role and the entries are grouped once. A role's sum is
0 when the player held the role but every input was missing, and NULL when the
player never held it.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Role:
    """One role: which rows qualify, who is credited, and what is measured.

    ``sums`` and ``means`` map an output name to an input expression.
    """

    name: str
    when: Column
    player: str
    sums: dict[str, Column] = field(default_factory=dict)
    means: dict[str, Column] = field(default_factory=dict)

    def only(self, outputs: Collection[str]) -> Role:
        """The same role measuring only the named outputs."""
        pick = lambda metrics: {out: expr for out, expr in metrics.items() if out in outputs}
        return replace(self, sums=pick(self.sums), means=pick(self.means))


_ENTRY = "__entry"
_ROLE = "__role"


def role_entries(df: DataFrame, group_keys: Sequence[str], roles: Sequence[Role],
                 player_alias: str) -> DataFrame:
    """Expand rows into ``(group keys, role, player, metric slots)`` entries."""
    slots = [(r.name, out, expr) for r in roles for out, expr in list(r.sums.items()) + list(r.means.items())]
    entries = []
    for r in roles:
        fields = [F.lit(r.name).alias(_ROLE), F.col(r.player).alias(player_alias)]
        for role_name, out, expr in slots:
            value = expr if role_name == r.name else F.lit(None)
            fields.append(value.cast("double").alias(out))
        entries.append(F.when(r.when & F.col(r.player).isNotNull(), F.struct(*fields)))
    exploded = df.select(*group_keys, F.explode(F.array(*entries)).alias(_ENTRY))
    return exploded.where(F.col(_ENTRY).isNotNull()).select(*group_keys, f"{_ENTRY}.*")


def role_aggregates(roles: Sequence[Role]) -> list[Column]:
    """The aggregate expressions over role entries, in role then metric order."""
    aggs = []
    for r in roles:
        held = F.max(F.col(_ROLE) == F.lit(r.name))
        for out in r.sums:
            aggs.append(F.when(held, F.coalesce(F.sum(out), F.lit(0.0))).alias(out))
        for out in r.means:
            aggs.append(F.avg(out).alias(out))
    return aggs


def multi_role_rollup(df: DataFrame, group_keys: Sequence[str], roles: Sequence[Role],
                      player_alias: str) -> DataFrame:
    """One row per (group keys, player) across all roles; one scan, one shuffle.

    Roles that measure nothing still give the rows, with the keys alone.
    """
    entries = role_entries(df, group_keys, roles, player_alias)
    keys, metrics = [*group_keys, player_alias], role_aggregates(roles)
    return entries.groupBy(*keys).agg(*metrics) if metrics else entries.select(*keys).distinct()


# ---------------------------------------------------------------------------
# Mergeable partials, for rollups maintained batch by batch
# ---------------------------------------------------------------------------


def role_partial_aggregates(roles: Sequence[Role]) -> list[Column]:
    """Aggregates over role entries giving mergeable partials: entry counts, sums, counts."""
    aggs = []
    for r in roles:
        aggs.append(F.count_if(F.col(_ROLE) == F.lit(r.name)).alias(f"__held_{r.name}"))
        for out in list(r.sums) + list(r.means):
            aggs += [F.sum(out).alias(f"{out}__sum"), F.count(out).alias(f"{out}__n")]
    return aggs


def partial_aggregates(roles: Sequence[Role]) -> list[Column]:
    """Aggregates that add partials (or partial-shaped rows) up into totals."""
    merged = []
    for r in roles:
        merged.append(F.sum(f"__held_{r.name}").alias(f"__held_{r.name}"))
        for out in list(r.sums) + list(r.means):
            merged += [F.sum(f"{out}__sum").alias(f"{out}__sum"),
                       F.sum(f"{out}__n").alias(f"{out}__n")]
    return merged


def finish_totals(totals: DataFrame, keys: Sequence[str], roles: Sequence[Role]) -> DataFrame:
    """Finish totals that are already one row per key: sums (0 if held) and means."""
    cols = []
    for r in roles:
        held = F.col(f"__held_{r.name}") > 0
        for out in r.sums:
            cols.append(F.when(held, F.coalesce(F.col(f"{out}__sum"), F.lit(0.0))).alias(out))
        for out in r.means:
            cols.append(F.when(F.col(f"{out}__n") > 0,
                               F.col(f"{out}__sum") / F.col(f"{out}__n")).alias(out))
    return totals.select(*keys, *cols)
