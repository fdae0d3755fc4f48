"""Log jobs checked against straightforward Python over the same rows."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tessera.functions.payloads import encode_cell, with_decoded
from tessera.operators import changelog as cl
from tessera.plans import log_tables

INT64 = (-(2 ** 63), 2 ** 63 - 1)


def reason_of(payload: bytes | None):
    """Validation of one payload with the standard JSON parser, for comparison."""
    if payload is None:
        return None
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        value = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(value, dict):
        return "not_object"

    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1]

    if not (is_int(value.get("x")) and is_int(value.get("y"))):
        return "bad_coordinate"
    for name in ("generation", "neighborCount"):
        if value.get(name) is not None and not is_int(value[name]):
            return "bad_field"
    if value.get("alive") is not None and not isinstance(value["alive"], bool):
        return "bad_field"
    return None


def decode(payload: bytes):
    v = json.loads(payload.decode("utf-8"))
    return (v["x"], v["y"], -1 if v.get("generation") is None else v["generation"],
            False if v.get("alive") is None else v["alive"],
            0 if v.get("neighborCount") is None else v["neighborCount"])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def log_rows(folder):
    return pq.read_table(os.path.join(folder, "cell_log.parquet")).to_pylist()


# Made up for this test: payloads that exercise every validation branch.
EDGE_PAYLOADS = [
    None, b'{"x":1,"y":2}', b' {"y":-2, "x":-1, "alive":true} ', b'{"x":1.0,"y":2}', b'{"x":"1","y":2}',
    b'{"x":9223372036854775807,"y":-9223372036854775808}', b'{"x":9223372036854775808,"y":0}',
    b'{"x":null,"y":1}', b'{"y":1}', b'[1,2]', b'null', b'"text"', b'{"x":1,"y":2', b'{"x":1,"y":2} trailing',
    b'\xac\xed\x00\x05sr', b'\xff\xfe', b'{"x":1,"y":2,"generation":"3"}', b'{"x":1,"y":2,"alive":1}',
    b'{"x":1,"y":2,"neighborCount":2.5}', b'{"x":1,"y":2,"generation":null,"alive":null,"neighborCount":null}',
    b'{"x":1,"y":2,"note":"caf\xc3\xa9 \xe2\x98\x83"}', b'{"x":true,"y":2}', b'{"x":1e2,"y":2}', b'',
    b'{"x":1,"y":2,"y":3}', b'{"x":1,"x":null,"y":3}', b'{"x":1.0,"y":2,"y":3}', b'{"x":1,"y":"a","y":3,"alive":1,"alive":true}', b'{"x":1,"y":2,"y":3} trailing',
    b'{"x":1,"y":2,"y":3},{"x":4}', b'{"x":1,"y":2,"note":{"a":1,"a":2}}', b'{"x":1,"y":2,"y":3', b'{"y":2,"y":3}',
]


def test_edge_payloads_validate_like_python_json(spark):
    df = spark.createDataFrame([(p,) for p in EDGE_PAYLOADS], "payload binary")
    for r in with_decoded(df).collect():
        payload = bytes(r.payload) if r.payload is not None else None
        assert r.reason == reason_of(payload), payload
        if payload is not None and r.reason is None:
            assert (r.x, r.y, r.generation, r.alive, r.neighbor_count) == decode(payload)


def test_log_payloads_validate_and_decode_like_python_json(spark, folder, log_rows):
    decoded = with_decoded(spark.read.parquet(os.path.join(folder, "cell_log.parquet")))
    rows = decoded.select("payload", "reason", "x", "y", "generation", "alive", "neighbor_count").collect()
    assert len(rows) == len(log_rows)
    for r in rows:
        payload = bytes(r.payload) if r.payload is not None else None
        assert r.reason == reason_of(payload)
        if payload is not None and r.reason is None:
            assert (r.x, r.y, r.generation, r.alive, r.neighbor_count) == decode(payload)


def test_encoding_round_trips(spark, folder):
    encoded = log_tables.encode_cell_records(spark, folder)
    decoded = with_decoded(encoded.withColumnRenamed("value", "payload"))
    original = with_decoded(spark.read.parquet(os.path.join(folder, "cell_log.parquet"))).where(
        F.col("reason").isNull())
    cols = ["topic", "log_partition", "log_offset", "x", "y", "generation", "alive", "neighbor_count"]
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    assert sorted(decoded.select(*cols).collect()) == sorted(original.select(*cols).collect())


def test_quarantine_holds_every_bad_row(spark, folder, log_rows):
    got = sorted((r.topic, r.log_partition, r.log_offset, r.reason)
                 for r in log_tables.quarantine_bad_payloads(spark, folder).collect())
    expected = sorted((r["topic"], r["log_partition"], r["log_offset"], reason_of(r["payload"]))
                      for r in log_rows if reason_of(r["payload"]) is not None)
    assert got == expected


def _world_winners(log_rows):
    best = {}
    for r in log_rows:
        if r["topic"] != "grid-world" or reason_of(r["payload"]) is not None:
            continue
        key = r["record_key"]
        order = (r["log_offset"], r["log_time"], r["log_partition"])
        if key not in best or order > best[key][0]:
            best[key] = (order, r)
    return {k: v[1] for k, v in best.items()}


def test_current_grid_from_log(spark, folder, log_rows):
    expected = set()
    for r in _world_winners(log_rows).values():
        if r["payload"] is not None:
            x, y, g, alive, n = decode(r["payload"])
            if alive:
                expected.add((x, y, g, n))
    got = {tuple(r) for r in log_tables.current_grid_from_log(spark, folder).collect()}
    assert got == expected


def test_merge_changes_into_grid(spark, folder, log_rows):
    initial = pq.read_table(os.path.join(folder, "initial_cells.parquet")).to_pylist()
    grid = {(r["x"], r["y"]): 0 for r in initial if r["x"] is not None and r["y"] is not None}
    for r in _world_winners(log_rows).values():
        if r["payload"] is None:
            text = r["record_key"].decode()
            x, y = text[3:].split("-", 1) if not text[3:].startswith("-") else ("-" + text[4:].split("-", 1)[0], text[4:].split("-", 1)[1])
            grid.pop((int(x), int(y)), None)
        else:
            x, y, g, alive, _ = decode(r["payload"])
            if alive:
                grid[(x, y)] = g
            else:
                grid.pop((x, y), None)
    got = {(r.x, r.y): r.generation for r in log_tables.merge_changes_into_grid(spark, folder).collect()}
    assert got == grid


def test_stale_generation_records(spark, folder, log_rows):
    seen = {}
    per_key = defaultdict(list)
    for r in log_rows:
        if r["payload"] is not None and reason_of(r["payload"]) is None:
            seen[(r["topic"], r["log_partition"], r["log_offset"])] = r
    for r in seen.values():
        per_key[(r["topic"], r["record_key"])].append(r)
    expected = set()
    for rows in per_key.values():
        newest = None
        for r in sorted(rows, key=lambda r: r["log_offset"]):
            g = decode(r["payload"])[2]
            if newest is not None and g < newest:
                expected.add((r["topic"], r["log_partition"], r["log_offset"], g, newest))
            newest = g if newest is None else max(newest, g)
    got = {(r.topic, r.log_partition, r.log_offset, r.generation, r.newest_before)
           for r in log_tables.stale_generation_records(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("chunk", [1, 3, 17])
def test_chunked_look_backs_do_not_depend_on_chunk_size(spark, folder, chunk):
    log = cl.dedupe_positions(spark.read.parquet(os.path.join(folder, "cell_log.parquet")))
    small = log.select("topic", "log_partition", "log_offset", "record_key", "payload", "log_time")
    from tessera.operators.ordered import previous_row, running_max_before
    a = running_max_before(small, ["topic", "log_partition"], "log_offset", "log_time", "m", chunk_size=chunk)
    b = running_max_before(small, ["topic", "log_partition"], "log_offset", "log_time", "m")
    assert sorted(a.select("topic", "log_partition", "log_offset", "m").collect()) == \
        sorted(b.select("topic", "log_partition", "log_offset", "m").collect())
    c = previous_row(small, ["topic", "record_key"], "log_offset", ["payload"], chunk_size=chunk)
    d = previous_row(small, ["topic", "record_key"], "log_offset", ["payload"])
    cols = ["topic", "log_partition", "log_offset", "prev_payload", "prev_exists"]
    assert sorted(c.select(*cols).collect()) == sorted(d.select(*cols).collect())


def test_latest_by_key_handles_tombstones_and_order(spark):
    rows = [("t", b"a", 0, 1, b"v1"), ("t", b"a", 0, 2, None),
            ("t", b"b", 1, 1, b"v1"), ("t", b"b", 1, 2, None), ("t", b"b", 1, 3, b"v2")]
    log = spark.createDataFrame([(t, k, p, o, v, None, 0) for t, k, p, o, v in reversed(rows)],
                                "topic string, record_key binary, log_partition int, log_offset long, "
                                "payload binary, log_time timestamp, time_type int")
    got = [(r.record_key, r.payload) for r in cl.latest_by_key(log).collect()]
    assert got == [(b"b", b"v2")]
    assert cl.compact_log(log).count() == 2


def test_reduce_newest_ignores_order(spark):
    rows = [(0, 0, 0, True, 5), (0, 0, 1, False, 1), (0, 0, 1, True, 2)]
    for order in (rows, rows[::-1], [rows[1], rows[0], rows[2]]):
        df = spark.createDataFrame(order, "x long, y long, generation long, alive boolean, neighbor_count long")
        assert [tuple(r) for r in cl.reduce_newest(df).collect()] == [(0, 0, 1, True, 3)]


def test_encode_keeps_tombstones_null(spark):
    df = spark.createDataFrame([(1, 2, 3, True, 0, True), (5, 6, 7, False, 1, False)],
                               "x long, y long, generation long, alive boolean, neighbor_count long, present boolean")
    out = df.select(encode_cell(present=F.col("present")).alias("v")).collect()
    assert json.loads(bytes(out[0].v)) == {"x": 1, "y": 2, "generation": 3, "alive": True, "neighborCount": 0}
    assert out[1].v is None


def test_last_record_of_each_window(spark, folder, log_rows):
    last = {}
    for r in log_rows:
        if reason_of(r["payload"]) is None:
            key = (r["log_time"].replace(tzinfo=None, microsecond=0), r["topic"], r["record_key"])
            key = (key[0].replace(second=key[0].second // 10 * 10), *key[1:])
            last[key] = max(last.get(key, (-1, -1, b"")), (r["log_offset"], r["log_partition"], r["payload"] or b""))
    expected = {key: decode(payload)[2:] if payload else (None, None, None) for key, (_, _, payload) in last.items()}
    got = log_tables.windowed_latest_by_key(spark, folder).withColumn("start", F.date_format("window_start", "yyyy-MM-dd HH:mm:ss")).collect()
    assert len(got) == len(expected)
    assert {(r.start, r.topic, bytes(r.record_key)): (r.generation, r.alive, r.neighbor_count) for r in got} == {
        (str(start), topic, key): cell for (start, topic, key), cell in expected.items()}
    assert all(f"key{r.x}-{r.y}".encode() == bytes(r.record_key) and (r.window_end - r.window_start).seconds == 10 for r in got)


def test_reader_lag_does_not_depend_on_chunk_size(spark, folder, monkeypatch):
    expected = sorted(log_tables.consumer_lag(spark, folder).collect(), key=str)
    monkeypatch.setattr(log_tables, "LAG_CHUNK_BITS", 3)
    assert sorted(log_tables.consumer_lag(spark, folder).collect(), key=str) == expected
