"""Pack conversations into prefix trees so that shared leading turns are trained on only once.

Each node is a turn, and a tree's tokens are those of its nodes in depth-first order. A token's
position id is its offset in any conversation that contains it. It may attend to earlier tokens in
its own node and to the node's ``ancestors`` (half-open token intervals), which matches its context
in the unpacked conversation. Weighting each node's loss by ``n_conversations`` reproduces the
unpacked loss.

Sorting by path puts conversations in depth-first order. A large tree is split into rows of bounded
size, built in parallel across tasks, and still stores each turn once. A later row references its
shared prefix by key in ``trunk`` instead of repeating it. All of the row's tokens attend to that
prefix, and all of its conversations start with it. The row that stores a referenced turn lists it
in ``lent``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.core.ordering import with_global_index
from shelfrank.core.scratch import materialize
from shelfrank.core.skew import salted_lookup_join
from shelfrank.llm.chat_template import ChatTokenizer, parse_conversation, unescape
from shelfrank.llm.columns import broadcast_model
from shelfrank.llm.ragged import concat_ranges
from shelfrank.session import task_count

TREES_SCHEMA = """token_ids ARRAY<INT>, position_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>,
    nodes ARRAY<STRUCT<
        start INT, end INT, n_conversations INT, ancestors ARRAY<STRUCT<start INT, end INT>>
    >>,
    conversations ARRAY<STRUCT<conv_id BIGINT, last_node INT>>,
    trunk ARRAY<STRING>, lent ARRAY<STRUCT<key STRING, start INT, end INT>>"""
DECODED_CONVERSATIONS_SCHEMA = """conv_id BIGINT, formatted STRING, turns ARRAY<STRUCT<role STRING, text STRING>>,
    loss_texts ARRAY<STRING>, n_tokens BIGINT, tree_conversations BIGINT"""
_CONVERSATIONS_PER_TASK = 50_000
_ROWS_AT_ONCE = 128

Turn = tuple[str, str]


def build_chat_trees(
    turns_df: DataFrame,
    rank_file: Path | str,
    max_tree_tokens: int = 8192,
    max_tree_conversations: int = 256,
) -> DataFrame:
    """Format and tokenize rows of ``conv_id, turn, role, text`` into prefix trees.

    The two limits only control where a tree is split into rows. A conversation's unshared turns are
    never split, so they alone may exceed ``max_tree_tokens``; if it has none, its ``last_node`` is
    null. A null role or text is treated as empty. Input rows are ordered by turn (nulls last), then
    by role and text, and duplicates are kept. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces no trees. As with documents, each
    conversation must fit in a task's memory.
    """
    tokenizer = broadcast_model(
        turns_df.sparkSession, ChatTokenizer(Path(rank_file).read_bytes())
    )
    schema = to_arrow_schema(StructType.fromDDL(TREES_SCHEMA))

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_batches(
            _build_trees(_iter_rows(batches), tokenizer.value, max_tree_tokens), schema
        )

    shared_df, singleton_df = _conversations(turns_df)
    shared_trees_df = _sort_depth_first(shared_df, max_tree_conversations).mapInArrow(
        build_partition, TREES_SCHEMA
    )
    singleton_trees_df = singleton_df.withColumn("is_own", F.lit(True)).mapInArrow(
        build_partition, TREES_SCHEMA
    )
    # Constant empty arrays let Spark prune the singleton branch when filtering for shared prefixes.
    empty_arrays = {
        name: F.array().cast(singleton_trees_df.schema[name].dataType)
        for name in ("trunk", "lent")
    }
    return materialize(shared_trees_df).unionByName(
        singleton_trees_df.withColumns(empty_arrays)
    )


def with_shared_prefixes(trees_df: DataFrame) -> DataFrame:
    """Add ``trunk_ids`` and ``trunk_mask`` for readers that need self-contained rows."""
    slice_exprs = (
        f"slice({n}, start + 1, end - start) AS {n}" for n in ("token_ids", "loss_mask")
    )
    shared_turns_df = (
        trees_df.where("size(lent) > 0")
        .select("*", F.inline("lent"))
        .selectExpr("key", *slice_exprs)
    )
    subtrees_df = trees_df.where("size(trunk) > 0")
    subtrees_df = subtrees_df.withColumn("fork", F.try_element_at("trunk", F.lit(-1)))
    prefix_keys_df = subtrees_df.select(
        "fork", F.posexplode("trunk").alias("depth", "key")
    ).distinct()
    prefixes_df = (
        salted_lookup_join(prefix_keys_df, shared_turns_df, "key", salt="fork")
        .groupBy("fork")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(depth, token_ids, loss_mask))) AS path"
            )
        )
        .select("fork", F.flatten("path.token_ids"), F.flatten("path.loss_mask"))
        .toDF("fork", "trunk_ids", "trunk_mask")
    )
    joined_df = salted_lookup_join(
        subtrees_df, prefixes_df, "fork", salt="conversations"
    ).drop("fork")
    return joined_df.select(*trees_df.columns, "trunk_ids", "trunk_mask").union(
        trees_df.where("size(trunk) = 0").select("*", F.array(), F.array())
    )


def decode_conversations(trees_df: DataFrame, rank_file: Path | str) -> DataFrame:
    """Reconstruct each conversation from the attention intervals of its last token.

    The result includes the ``formatted`` string, the ``turns`` parsed from it, and the unescaped
    ``loss_texts`` covered by the loss mask.
    """
    tokenizer = broadcast_model(
        trees_df.sparkSession, ChatTokenizer(Path(rank_file).read_bytes())
    )
    schema = to_arrow_schema(StructType.fromDDL(DECODED_CONVERSATIONS_SCHEMA))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = (tree for batch in batches for tree in batch.to_struct_array())
        return _iter_batches(
            (row for tree in trees for row in _decode_tree(tree, tokenizer.value)),
            schema,
        )

    input_df = with_shared_prefixes(trees_df).drop("position_ids", "trunk", "lent")
    return input_df.mapInArrow(decode_partition, DECODED_CONVERSATIONS_SCHEMA)


class _PrefixTreeBuilder:
    """Builds one row from conversations that share the prefix ``trunk``, in depth-first order."""

    def __init__(self, trunk: list[Turn]) -> None:
        self._trunk, self._path = _prefix_keys(trunk), []
        self._ids = []
        self._mask = []
        self._first_positions = []
        self._nodes, self._conversations = [], []

    def takes(self, n_shared: int, added_tokens: int, budget: int) -> bool:
        """Check whether a conversation sharing ``n_shared`` turns with the previous one fits."""
        has_capacity = not added_tokens or len(self._ids) + added_tokens <= budget
        return has_capacity and n_shared >= max(len(self._trunk), 1)

    def add(
        self, conv_id: int | None, encoded: list[tuple[list, list]], n_shared: int
    ) -> None:
        """Add a conversation whose first ``n_shared`` turns match the previous conversation."""
        del self._path[n_shared - len(self._trunk) :]
        positions = list(accumulate((len(ids) for ids, _ in encoded), initial=0))
        self._first_positions += positions[n_shared:-1]
        for ids, mask in encoded[n_shared:]:
            ancestors = (
                _attention_intervals(self._nodes[self._path[-1]]) if self._path else []
            )
            span = {"start": len(self._ids), "end": len(self._ids) + len(ids)}
            self._path.append(len(self._nodes))
            self._nodes.append({**span, "n_conversations": 0, "ancestors": ancestors})
            self._ids += ids
            self._mask += mask
        for node in self._path:
            self._nodes[node]["n_conversations"] += 1
        self._conversations.append((conv_id, self._path[-1] if self._path else None))

    def as_row(self, next_prefix: list[Turn]) -> dict:
        """Return the finished row, given the prefix that it shares with the next row."""
        keys = _prefix_keys(next_prefix)[len(self._trunk) :]
        spans = [(node["start"], node["end"]) for node in self._nodes]
        sizes = np.int64([end - start for start, end in spans])
        return {
            "token_ids": np.array(self._ids, np.int32),
            "position_ids": concat_ranges(
                np.int64(self._first_positions), sizes
            ).astype(np.int32),
            "loss_mask": self._mask,
            "nodes": self._nodes,
            "conversations": self._conversations,
            "trunk": self._trunk,
            "lent": [(key, *spans[node]) for key, node in zip(keys, self._path)],
        }


def _prefix_keys(turns: list[Turn]) -> list[str]:
    """Return a hash key for each non-empty prefix of ``turns``, shortest first."""
    digest, keys = hashlib.blake2b(digest_size=16), []
    for turn in turns:
        digest.update(ascii(turn).encode())
        keys.append(digest.hexdigest())
    return keys


def _attention_intervals(node: dict) -> list[dict]:
    """Return the intervals that a node's last token attends to, merging adjacent ones."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1]["end"] == node["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": node["end"]}]
    return [*ancestors, {"start": node["start"], "end": node["end"]}]


def _conversations(turns_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``id, turns`` for conversations with a shared first turn, and for the rest."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turn = F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text)
    # Wrap the id in a struct to make it a null-safe join key.
    keyed_df = turns_df.select(
        F.expr("struct(bigint(conv_id) AS conv_id) AS id"), turn.alias("turn")
    )
    first_turn_hash = F.xxhash64(F.min("turn")["role"], F.min("turn")["text"]).alias(
        "opening"
    )
    first_turns_df = materialize(keyed_df.groupBy("id").agg(first_turn_hash))
    hash_flags_df = first_turns_df.groupBy("opening").agg(
        (F.count("*") > 1).alias("shares")
    )
    id_flags_df = salted_lookup_join(
        first_turns_df, hash_flags_df, "opening", salt="id"
    ).drop("opening")

    grouped = keyed_df.repartition("id").groupBy("id")
    conversations_df = grouped.agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    shared_ids_df = materialize(id_flags_df.where("shares"))
    return tuple(
        conversations_df.join(shared_ids_df, "id", how)
        for how in ("left_semi", "left_anti")
    )


def _sort_depth_first(conversations_df: DataFrame, run_length: int) -> DataFrame:
    """Partition sorted conversations into runs that overlap by one row (``is_own`` false) per side."""
    path = F.transform("turns", lambda turn: F.xxhash64(turn["role"], turn["text"]))
    indexed_df, count = with_global_index(
        conversations_df.withColumn("path", path), ["path", "id"], "place"
    )
    run_ids = f"sequence(greatest(place - 1, 0) div {run_length}, (place + 1) div {run_length})"
    n_partitions = task_count(
        conversations_df.sparkSession, count, run_length, _CONVERSATIONS_PER_TASK
    )
    return (
        indexed_df.withColumn("run", F.explode(F.expr(run_ids)))
        .repartitionById(n_partitions, F.expr(f"int(run % {n_partitions})"))
        .sortWithinPartitions("run", "place")
        .selectExpr("id", "turns", f"run = place div {run_length} AS is_own")
    )


def _build_trees(
    rows: Iterable[dict], tokenizer: ChatTokenizer, budget: int
) -> Iterator[dict]:
    builder, prev_turns, encoded = None, [], []
    for row in rows:
        turns = [(turn["role"], turn["text"]) for turn in row["turns"]]
        n_shared, prev_turns = _common_prefix_length(prev_turns, turns), turns
        del encoded[n_shared:]
        if row["is_own"]:
            encoded += [tokenizer.encode_turn(*turn) for turn in turns[len(encoded) :]]
        added_tokens = sum(len(ids) for ids, _ in encoded[n_shared:])
        if builder and not (
            row["is_own"] and builder.takes(n_shared, added_tokens, budget)
        ):
            yield builder.as_row(turns[:n_shared])
            builder = None
        if row["is_own"]:
            builder = builder or _PrefixTreeBuilder(turns[:n_shared])
            builder.add(row["id"]["conv_id"], encoded, n_shared)
    if builder:
        yield builder.as_row([])


def _common_prefix_length(first: list[Turn], second: list[Turn]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(first, second)) if a != b)
    return next(mismatches, min(len(first), len(second)))


def _decode_tree(tree: pa.StructScalar, tokenizer: ChatTokenizer) -> Iterator[dict]:
    token_ids, loss_mask, prefix_ids, prefix_mask = (
        np.asarray(tree[name].values)
        for name in ("token_ids", "loss_mask", "trunk_ids", "trunk_mask")
    )
    nodes = tree["nodes"].as_py()
    conversations = tree["conversations"].as_py()
    for conversation in conversations:
        last_node = conversation["last_node"]
        spans = (
            []
            if last_node is None
            else [
                slice(i["start"], i["end"])
                for i in _attention_intervals(nodes[last_node])
            ]
        )
        ids = np.concatenate(
            [prefix_ids, *(token_ids[span] for span in spans)]
        ).tolist()
        mask = np.concatenate([prefix_mask, *(loss_mask[span] for span in spans)])
        loss_spans = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2)
        formatted = tokenizer.decode(ids)
        yield {
            "conv_id": conversation["conv_id"],
            "formatted": formatted,
            "turns": parse_conversation(formatted),
            "loss_texts": [
                unescape(tokenizer.decode(ids[start:end])) for start, end in loss_spans
            ],
            "n_tokens": len(ids),
            "tree_conversations": len(conversations),
        }


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            yield from batch.slice(start, _ROWS_AT_ONCE).to_pylist()


def _iter_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
