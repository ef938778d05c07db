"""A small synthetic shop dataset covering the edge cases that the input schemas allow.

It includes nulls in nullable columns, duplicate rows, many ties, negative and 64-bit IDs, pre-epoch
timestamps, a crawler producing a third of the log, and deliberately malformed lines and categories.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.operators.features import RANKER_FEATURES
from shelfrank.sources.schemas import INPUT_TABLES

USER_IDS = [-(2**62), -7, 0, *range(1, 40), 2**62]
ITEM_IDS = [-(2**62), -9, 0, *range(100, 220), 2**62]
CRAWLER_USER_ID = 999
EVENT_TYPES = ["view"] * 8 + [
    "addtocart",
    "addtocart",
    "transaction",
    "View",
    "view ",
    "",
    None,
]
START = datetime(2025, 6, 29, 23, 40, tzinfo=timezone.utc)
START_MS = int(START.timestamp() * 1000)
CATEGORY_VALUES = [
    "7",
    "7",
    "12.7",
    "12.",
    ".5",
    "-3.9",
    "3e1",
    " 42 ",
    "007",
    "+5",
    "1e15",
    "1e-400",
]
CATEGORY_VALUES += [
    "n5",
    "5d",
    "NaN",
    "Infinity",
    "0x10",
    "4 2",
    "\t4",
    "4\n",
    "４２",
    "",
    ".",
    None,
]
BAD_LINES += [
    '1,2,vi"ew,3,',
    '1,2,"view"x,3,',
    '1,2, "view",3,',
    "+1,2,view,3,",
    "1,2,view,3,\r\r",
]
BAD_LINES += [
    "1, 2,view,3,",
    "1,２,view,3,",
    "1,2,view,3," + "9" * 19,
    "1,-,view,3,",
    '"' * 40_001,
]
BAD_LINES += [
    '"-5","2","a,""b""","3",""',
    '7,2,"",3,',
    '8,2,"""",3,\r',
    "x" * 50_000,
    '"",2,a,3,',
]


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write one Parquet file per table to ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def to_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema of the named input table."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


class _RandomDataGenerator(random.Random):
    def maybe(self, options: Sequence):
        return None if self.random() < 0.06 else self.choice(options)

    def time(self, max_minutes: int) -> datetime:
        return START + timedelta(
            minutes=self.randrange(max_minutes), microseconds=self.randint(-1, 1)
        )

    def repeating(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
        return self.sample(rows, len(rows))


def _generate_events(rng: _RandomDataGenerator) -> list[tuple]:
    timestamps = [0, -86_400_001] + [
        START_MS + minute * 60_000 for minute in range(0, 600, 3)
    ]
    user_ids = [CRAWLER_USER_ID] * 800 + [
        rng.maybe(USER_IDS[: rng.randint(1, len(USER_IDS))]) for _ in range(900)
    ]
    rows = [
        (
            rng.maybe(timestamps),
            user_id,
            rng.choice(EVENT_TYPES),
            rng.maybe(ITEM_IDS),
            rng.maybe([1]),
        )
        for user_id in user_ids
    ]
    rows += rng.choices(rows, k=100) + [(START_MS, 3, "view", 100, None)] * 600
    rows += [(None, 4000, "addtocart", 100, None), (START_MS, 4001, "view", 100, None)]
    return [(3 * i - 50, *row) for i, row in enumerate(rng.sample(rows, len(rows)))]


def _generate_factors(rng: _RandomDataGenerator, ids: list[int]) -> list[tuple]:
    def random_vector() -> list[float]:
        scale = rng.choice([4, 16, 64])
        return [rng.randint(-3, 3) / scale for _ in range(64)]

    shared_vectors = [[0.0] * 64, random_vector()]
    return [
        (key, rng.choice(shared_vectors) if rng.random() < 0.2 else random_vector())
        for key in ids
    ]


def _generate_ranker_nodes(rng: _RandomDataGenerator) -> list[tuple]:
    nodes = []
    node_ids = iter(rng.sample(range(-500, 500), 1000))

    def build_subtree(tree_id: int, depth: int, num_leaves: int) -> tuple[int, int]:
        node_id = next(node_ids)
        if num_leaves == 1:
            cover = rng.randint(1, 50)
            node_fields = ("", 0.0, node_id, node_id, rng.randint(-9, 9) / 32, 0.0)
        else:
            num_left_leaves = rng.randint(1, num_leaves - 1)
            left_id, left_cover = build_subtree(tree_id, depth + 1, num_left_leaves)
            right_id, right_cover = build_subtree(
                tree_id, depth + 1, num_leaves - num_left_leaves
            )
            split = (
                rng.choice(RANKER_FEATURES[:-1]),
                rng.choice([0.0, 0.25, 1.0, 4.0, 7.0]),
            )
            cover = left_cover + right_cover
            node_fields = (*split, left_id, right_id, 0.0, rng.random())
        nodes.append((node_id, tree_id, depth, num_leaves == 1, *node_fields, cover))
        return node_id, cover

    for tree_id, num_leaves in ((40, 25), (-3, 1), (7, 2), (9, 12)):
        build_subtree(tree_id, 0, num_leaves)
    return nodes


def _generate_impressions(rng: _RandomDataGenerator) -> list[tuple]:
    def random_recommendations() -> list:
        scores = [0.5, 0.5, round(rng.random(), 2)]
        entries = [
            (rng.maybe(ITEM_IDS[:20]), rng.maybe(scores))
            for _ in range(rng.randint(0, 5))
        ]
        return [rng.maybe([entry]) for entry in entries]

    rows = [
        (
            i,
            rng.time(45) + timedelta(days=rng.choice([0, 0, 0, 9])),
            rng.maybe(USER_IDS),
            rng.maybe("abcdefgh"),
            rng.choice(["control", "treatment", "treatment", "Control", None]),
            rng.choice([200] * 9 + [404, 499, 500, 599, 600]),
            rng.maybe([-1.0, 0.0, 20.0, 35.0, 120.0, rng.random() * 60]),
            rng.maybe([True, False]),
            rng.maybe([random_recommendations()]),
        )
        for i in range(500)
    ]
    return [
        *rows,
        (-1, START.replace(year=1969), None, None, "", 200, None, None, None),
    ]


def _generate_actions(
    rng: _RandomDataGenerator, impressions: list[tuple]
) -> list[tuple]:
    delays = [
        timedelta(minutes=m, microseconds=us) for m in (0, 5, 15) for us in (-1, 0, 1)
    ]
    sampled_impressions = rng.choices(impressions, k=400) + impressions[1:2] * 200
    return [
        (
            i,
            rng.maybe([shown_at + delay for delay in delays]),
            rng.maybe([impression_id] * 9 + [9999]),
            rng.maybe([entry[0] for entry in rest[-1] or () if entry] + ITEM_IDS[:1]),
            rng.maybe(["click", "click", "addtocart", "transaction", "Click"]),
            rng.maybe([0.0, 12.5]),
        )
        for i, (impression_id, shown_at, *rest) in enumerate(sampled_impressions)
    ]
