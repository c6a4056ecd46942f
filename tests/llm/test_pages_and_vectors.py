"""Web archives by an exact round trip, and vectors against brute force. All rows are made up."""

import base64
import hashlib

import numpy as np

from gridflow.llm import vector_dedup, warc


def test_archives_return_what_was_written(spark, tmp_path):
    pages = {1: "<p>same</p>", 2: "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n</p>", 3: "<p>same</p>", 4: None, 5: "", 6: "x" * 3_000_000, 7: "<p>same</p>"}
    table = spark.createDataFrame([(i, None if i == 2 else f"http://a.example/{i} \r\nX: y", h) for i, h in pages.items()],
                                  "page_id long, url string, html string").repartition(2)
    path = str(tmp_path / "archives")
    warc.write_archives(table, path, records_per_file=2)
    warc.register(spark)
    read = spark.read.format("warc").option("path", path)
    got = {int(r["record_id"].removeprefix(warc.ID_PREFIX)): r for r in read.load().collect()}
    assert set(got) == set(pages)
    for i, html in pages.items():
        payload, last = (html or "").encode(), {1: 7, 3: 7, 4: 5}.get(i)
        assert got[i]["payload_bytes"] == len(payload)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[i]["record_type"] == ("revisit" if last else "response")
        assert got[i]["refers_to"] == (f"{warc.ID_PREFIX}{last}" if last else None)
        assert (None if last else payload) == (got[i]["payload"] if got[i]["payload"] is None else bytes(got[i]["payload"]))
    assert read.load().where("record_type = 'revisit'").count() == 3
    headers = read.option("payload", "false").load().where(f"record_id = '{warc.ID_PREFIX}6'").collect()
    assert [(r["payload_bytes"], r["payload"]) for r in headers] == [(3_000_000, None)]


def test_pages_that_share_an_id_keep_their_payloads(spark, tmp_path):
    table = spark.createDataFrame([(1, "u", "same"), (1, "u", "only here"), (2, "u", "same")], "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_archives(table, path)
    warc.register(spark)
    rows = spark.read.format("warc").option("path", path).load().collect()
    got = {(r["record_id"].removeprefix(warc.ID_PREFIX), r["record_type"], r["payload"] and bytes(r["payload"])) for r in rows}
    assert len(rows) == 3 and got == {("1", "revisit", None), ("1", "response", b"only here"), ("2", "response", b"same")}


def test_close_vectors_are_linked(spark):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(12, 8))
    vectors = {i: (centers[i % 12] + rng.normal(scale=0.25, size=8)).tolist() for i in range(300)}
    odd = {300: None, 301: [0.0] * 8, 302: [float("nan")] * 8, 303: [None] * 8, 304: [1.0], 305: []}
    table = spark.createDataFrame([(i, v) for i, v in {**vectors, **odd}.items()], "vec_id long, embedding array<double>")
    found = vector_dedup.near_duplicates(table, cell_size=30, block=20).collect()
    units = np.array(list(vectors.values()))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = (units @ units.T >= 0.9) & ~np.eye(300, dtype=bool)
    group = np.arange(300)
    while (new := np.minimum(group, np.where(close, group, 300).min(axis=1))).tolist() != group.tolist():
        group = new
    expected = {i: (int(close[i].sum()), int(group[i])) for i in range(300)} | {i: (0, i) for i in odd}
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
    assert vector_dedup.near_duplicates(table.limit(0)).count() == 0


def test_vectors_link_within_every_length(spark):
    vectors = {1: [1.0, 0.0], 2: [1.0, 0.1], 3: [1.0, 0.0, 0.0], 4: [2.0, 0.0, 0.0], 5: [0.0, 1.0, 0.0], 6: [3.0, 0.1, 0.0], 7: [1.0]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.near_duplicates(table).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (2, 3), 4: (2, 3), 5: (0, 5), 6: (2, 3), 7: (0, 7)}


def test_blocks_link_alike_in_tiles_of_any_size():
    rng = np.random.default_rng(3)
    turn = np.r_[np.arange(40) * 0.3, 20 + np.zeros(9)]  # a chain of close vectors, and equal ones
    units, ids = np.stack([np.cos(turn / 7), np.sin(turn / 7)], axis=1), rng.permutation(49)
    close = (units @ units.T >= 0.9995) & ~np.eye(49, dtype=bool)
    rows = np.arange(49)
    for left, right in ((rows, rows), (rows[::2], rows[1::2])):
        within = close if left is right else close & (rows[:, None] % 2 != rows % 2)
        for tile in (4, 100):
            found = list(zip(*vector_dedup.block_links(ids, units, left, left if left is right else right, 0.9995, tile)))
            counts, group = dict.fromkeys(ids.tolist(), 0), {i: i for i in ids.tolist()}
            for i, n, _ in found:
                counts[i] += n
            for _ in ids:
                for i, _, g in found:
                    group[i] = group[g] = min(group[i], group[g])
            reached = ids.copy()
            for _ in ids:
                reached = np.minimum(reached, np.where(within, reached, 49).min(axis=1))
            assert counts == dict(zip(ids.tolist(), within.sum(axis=1).tolist()))
            assert group == dict(zip(ids.tolist(), reached.tolist()))
