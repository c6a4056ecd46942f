"""Wide merges against a plain outer join of made-up rows."""

import random

from gridflow.operators.joins import merge_wide


def _outer(left, right, keys, width):
    """Full outer join of lists of rows, whose first ``keys`` values are the keys; None equals None."""
    used, found = set(), []
    for row in left:
        match = [i for i, other in enumerate(right) if other[:keys] == row[:keys]]
        used.update(match)
        found += [row + right[i][keys:] for i in match] or [row + (None,) * width]
    missing = len(left[0]) - keys if left else 0
    return found + [other[:keys] + (None,) * missing + other[keys:] for i, other in enumerate(right) if i not in used]


def test_all_parts_meet_in_one_shuffle(spark, capsys):
    rng = random.Random(1)
    make = lambda n: [(rng.choice([1, 2, 3, 4, None]), rng.choice(["a", None]), rng.choice([1.5, None])) for _ in range(n)]
    parts = [make(6), make(5), make(4)]
    frames = [spark.createDataFrame(rows, f"k long, `s.t` string, v{i} double") for i, rows in enumerate(parts)]
    merged = merge_wide(frames, ["k", "s.t"])
    merged.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert merged.columns == ["k", "s.t", "v0", "v1", "v2"]
    expected = _outer(_outer(parts[0], parts[1], 2, 1), parts[2], 2, 1)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(expected, key=str)
