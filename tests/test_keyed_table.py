"""Tests for keyed tables: correctness against a reference dict, and per-batch read and write volume."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfrank.functions.numeric import nested_literal
from shelfrank.functions.times import MINUTE_MS
from shelfrank.sources import keyed_table, sharded_table
from shelfrank.sources.keyed_table import KeyedTable
from shelfrank.sources.sharded_table import ShardedTable, required_shard_levels
from shelfrank.streaming import sessions
from tests.comparison import count_scanned_rows, to_sorted_tuples

SCHEMA = "key BIGINT, value BIGINT"


def create_keyed_df(spark, keys, value: int = 0):
    key_col = F.explode(nested_literal(list(keys), "ARRAY<BIGINT>")).alias("key")
    return spark.range(value, value + 1, 1, 1).select(
        key_col, F.col("id").alias("value")
    )


def count_rows_by_file(directory) -> dict:
    return {
        file: pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet")
    }


def test_shard_capacity_grows_eightfold_per_level():
    assert [
        required_shard_levels(rows, 10) for rows in (0, 10, 11, 80, 81, 640, 641)
    ] == [0, 0, 1, 1, 2, 2, 3]


def test_lookup_prunes_files_and_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharded_table, "ROW_GROUP_BYTES", 4096)
    df = spark.range(160_000).selectExpr("id * 7 AS key", "id AS value")
    table = ShardedTable(spark, str(tmp_path), SCHEMA, ["key"]).appended(
        df, "all", level=1
    )
    small_df = table.scan(create_keyed_df(spark, [7, 8]))
    large_df = table.scan(create_keyed_df(spark, range(0, 280, 7)))
    assert to_sorted_tuples(small_df) == [(7, 1)] and len(
        small_df.inputFiles()
    ) <= 2 < len(table.parts)
    assert large_df.count() == 40 and count_scanned_rows(large_df) < 160_000 / 10
    assert table.scan(create_keyed_df(spark, [])).isEmpty()


@pytest.mark.parametrize("pushed_keys", [1000, 1])
def test_upsert_keeps_latest_rows_across_merges_splits_and_replays(
    spark, tmp_path, monkeypatch, pushed_keys
):
    monkeypatch.setattr(sharded_table, "MAX_PUSHED_KEYS", pushed_keys)
    monkeypatch.setattr(keyed_table, "SHARD_ROWS", 20)
    monkeypatch.setattr(keyed_table, "PARTS_BEFORE_MERGE", 2)
    rng = random.Random(pushed_keys)
    snapshots = {-1: {}}
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for attempt, (batch_id, size) in enumerate(
        zip([0, 1, 2, 2, 3, 4, 5], [15, 70, 9, 12, 0, 50, 3])
    ):
        keys = rng.sample(range(-50, 50), size)
        table.upsert(create_keyed_df(spark, keys, attempt), batch_id, size or None)
        snapshots[batch_id] = snapshots[batch_id - 1] | dict.fromkeys(keys, attempt)
    (tmp_path / "parts-6.json").write_text('{"parts": [')
    assert (
        to_sorted_tuples(table.read()) == sorted(snapshots[5].items())
        and table.next_batch_id() == 6
    )
    keys_df = create_keyed_df(spark, range(12)).selectExpr("int(key)")
    assert to_sorted_tuples(table.read(3, keys_df)) == sorted(
        x for x in snapshots[2].items() if 0 <= x[0] < 12
    )


def test_small_batches_have_bounded_read_and_write_amplification(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "SHARD_ROWS", 100)
    monkeypatch.setattr(keyed_table, "PARTS_BEFORE_MERGE", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in (0, 1):
        table.upsert(create_keyed_df(spark, range(3000), batch_id), batch_id, 3000)
    for batch_id in range(2, 6):
        existing_files, updates_df = count_rows_by_file(tmp_path), create_keyed_df(
            spark, range(3), batch_id
        )
        assert (
            count_scanned_rows(table.read(batch_id, updates_df.select("key")))
            < 6000 / 10
        )
        table.upsert(updates_df, batch_id, 3)
        rows_written = sum(
            n
            for file, n in count_rows_by_file(tmp_path).items()
            if file not in existing_files
        )
        assert 3 < rows_written < 3000 / 10
    assert to_sorted_tuples(table.read()) == [
        (key, 5 if key < 3 else 1) for key in range(3000)
    ]


def test_cleanup_only_removes_files_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "PARTS_BEFORE_MERGE", 2)
    monkeypatch.setattr(keyed_table, "KEPT_BATCHES", 2)
    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(
        create_keyed_df(spark, [0]), 0, 1
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in range(1, 5):
        table.upsert(create_keyed_df(spark, [batch_id]), batch_id, 1)
    assert sorted(path.name[:9] for path in tmp_path.glob("changes-*")) == [
        "changes-0",
        "changes-3",
        "changes-4",
    ]
    assert table.read(before=4).count() == 4


def test_watermark_bounds_session_state_size(spark, tmp_path):
    def create_views_df(user_ids, minute: int):
        keyed_df = create_keyed_df(spark, user_ids, minute * MINUTE_MS)
        return keyed_df.selectExpr(
            "0 seq", "key user_id", "value timestamp_ms", "'view' event"
        )

    job = sessions.session_signals(
        create_views_df([], 0), str(tmp_path), watermark_minutes=5
    )
    state_sizes = []
    for batch_id in range(50):
        job.store(
            create_views_df(
                [-1, *range(10 * batch_id, 10 * batch_id + 10)], 10 * batch_id
            ),
            batch_id,
        )
        state_sizes.append(sum(count_rows_by_file(tmp_path).values()))
    assert max(state_sizes) == max(state_sizes[:15]) < 150
    assert to_sorted_tuples(job.result(), "user_id") == [
        (user_id,) for user_id in [-1, *range(470, 500)]
    ]

    job.store(create_views_df([470, 1], 485).union(create_views_df([471, 2], 484)), 50)
    event_counts = dict(
        to_sorted_tuples(job.result(), "user_id", "session_event_count")
    )
    assert [event_counts.get(user_id) for user_id in (-1, 470, 1, 471, 2)] == [
        2,
        2,
        1,
        1,
        None,
    ]
