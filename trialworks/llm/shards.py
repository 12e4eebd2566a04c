"""Sharded lookup of keys extracted from texts against an arbitrarily large table.

Texts are split into *blocks*, and the table is partitioned by key into *shards*. Each block
requests every distinct key once, and the responses are routed back to the block's original
partition. Keys and values are shuffled as packed arrays, and a task holds only one shard or one
block in memory at a time.

The table has a ``key`` column, whose low bits are a hash, followed by non-negative integer
columns. Values are summed per key, so a missing key returns zeros.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, struct, when
from pyspark.sql.types import StructType

from trialworks.llm.words import iter_text_chunks, to_utf8_bytes
from trialworks.sources.tables import materialize

ROWS_PER_SHARD = 1 << 20

# A block id stores its partition id above this many low bits.
_BLOCK_BITS = 32
# Sentinel used as the block id of table fragments and as the shard id of a block's own rows.
_TABLE_BLOCK_ID = -1
_MESSAGE_SCHEMA = "block long, shard long, data binary"

KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]
# Takes all keys of a block and returns an array of shape (n_values, n_keys).
LookupFn = Callable[[np.ndarray], np.ndarray]


def map_with_lookup(
    texts: DataFrame,
    table: DataFrame,
    extract_keys: KeyExtractor,
    process_block: Callable[[pa.RecordBatch, LookupFn], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``process_block`` to each block of rows, preserving partitioning and row order.

    ``texts`` must have a binary ``text`` column.
    """
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_values = len(table.columns) - 1
    n_shards = max(n_cores, -(-table.count() // ROWS_PER_SHARD))

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, _, data in _iter_messages(batches):
            keys = np.sort(extract_keys(_deserialise_block(data)))
            keys = keys[_run_starts(keys)]
            groups = _group_by_shard(keys, n_shards)
            yield from _to_message_batches(
                (block_id, shard_id, keys[idx].tobytes()) for shard_id, idx in groups
            )

    def process_responses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, messages in itertools.groupby(
            _iter_messages(batches), lambda message: message[0]
        ):
            block_data, *responses = (data for _, _, data in messages)
            yield process_block(
                _deserialise_block(block_data),
                _build_lookup(responses, n_shards, n_values),
            )

    # Materialise the blocks so that a retried task sees the same ones the responses refer to.
    blocks = materialize(texts.mapInArrow(_serialise_blocks, _MESSAGE_SCHEMA))
    n_partitions = 1 + ((blocks.agg(F.max("block")).first()[0] or 0) >> _BLOCK_BITS)
    responses_df = (
        table.mapInArrow(
            lambda batches: _partition_table(batches, n_shards), _MESSAGE_SCHEMA
        )
        .union(blocks.mapInArrow(emit_requests, _MESSAGE_SCHEMA))
        .repartitionById(n_shards, expr("int(shard)"))
        .sortWithinPartitions("shard", "block")
        .mapInArrow(
            lambda batches: _answer_lookup_requests(batches, n_values), _MESSAGE_SCHEMA
        )
    )
    return (
        blocks.union(responses_df)
        .repartitionById(n_partitions, expr(f"int(shiftright(block, {_BLOCK_BITS}))"))
        .sortWithinPartitions("block", "shard")
        .mapInArrow(process_responses, schema)
    )


def with_lookup_fields(
    documents: DataFrame,
    table: DataFrame,
    extract_keys: KeyExtractor,
    compute_fields: Callable[[pa.RecordBatch, LookupFn], pa.StructArray],
    fields_ddl: str,
    **inputs: Column,
) -> DataFrame:
    """Add or replace the columns in ``fields_ddl``, computing them from ``text`` and ``inputs``."""
    without_text = struct("*").withField("text", isnotnull("text"))
    columns = {"text": to_utf8_bytes("text"), "document": without_text, **inputs}
    texts = documents.select(*(column.alias(name) for name, column in columns.items()))
    fields_schema = StructType.fromDDL(fields_ddl)

    def append_fields(block: pa.RecordBatch, lookup: LookupFn) -> pa.RecordBatch:
        return block.append_column("fields", compute_fields(block, lookup))

    schema = StructType([*texts.schema]).add("fields", fields_schema)
    text = when(col("document.text"), col("text").cast("string"))
    document = col("document").withField("text", text)
    for name in fields_schema.names:
        document = document.withField(name, col("fields")[name])
    enriched_df = map_with_lookup(texts, table, extract_keys, append_fields, schema)
    return enriched_df.select(document.alias("document")).select("document.*")


def fetch_values(table: DataFrame, keys: np.ndarray) -> np.ndarray:
    """Look up an in-memory array of keys, returning values in the same layout as ``LookupFn``."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    keys_df = table.sparkSession.createDataFrame(pa.table({"key": unique_keys}))
    matched_keys, sums = _sum_table_by_key(
        table.join(broadcast(keys_df), "key", "semi").toArrow()
    )
    return _lookup_values(unique_keys, matched_keys, sums)[:, inverse]


def _serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block_ids = itertools.count(TaskContext.get().partitionId() << _BLOCK_BITS)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for rows, _ in iter_text_chunks(batch["text"]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch[rows])
            yield from _to_message_batches(
                [(next(block_ids), _TABLE_BLOCK_ID, sink.getvalue().to_pybytes())]
            )


def _deserialise_block(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def _partition_table(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch_group in _batch_by_size(batches, len, ROWS_PER_SHARD // 4):
        keys, values = _sum_table_by_key(pa.Table.from_batches(batch_group))
        yield from _to_message_batches(
            (
                _TABLE_BLOCK_ID,
                shard_id,
                len(idx).to_bytes(8)
                + keys[idx].tobytes()
                + _pack_values(values[:, idx]),
            )
            for shard_id, idx in _group_by_shard(keys, n_shards)
        )


def _merge_shard_fragments(
    fragments: list[bytes], n_values: int
) -> tuple[np.ndarray, np.ndarray]:
    keys = [np.empty(0, np.int64)]
    values = [np.empty((n_values, 0), np.uint8)]
    for fragment in fragments:
        keys.append(
            np.frombuffer(fragment, np.int64, int.from_bytes(fragment[:8]), offset=8)
        )
        values.append(_unpack_values(fragment[8 + keys[-1].nbytes :], n_values))
    return _sum_by_key(np.concatenate(keys), np.hstack(values))


def _answer_lookup_requests(
    batches: Iterator[pa.RecordBatch], n_values: int
) -> Iterator[pa.RecordBatch]:
    def iter_responses() -> Iterator[tuple[int, int, bytes]]:
        for _, messages in itertools.groupby(
            _iter_messages(batches), lambda message: message[1]
        ):
            fragments, shard = [], None
            for block_id, shard_id, data in messages:
                if block_id == _TABLE_BLOCK_ID:
                    fragments.append(data)
                else:
                    shard = shard or _merge_shard_fragments(fragments, n_values)
                    yield block_id, shard_id, _pack_values(
                        _lookup_values(np.frombuffer(data, np.int64), *shard)
                    )

    return _to_message_batches(iter_responses())


def _build_lookup(responses: list[bytes], n_shards: int, n_values: int) -> LookupFn:
    """Build a lookup function from responses, which omit keys and list values in request order."""

    def lookup(keys: np.ndarray) -> np.ndarray:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        values = np.empty((n_values, len(unique_keys)), np.int64)
        for (_, idx), response in zip(
            _group_by_shard(unique_keys, n_shards), responses, strict=True
        ):
            values[:, idx] = _unpack_values(response, n_values)
        return values.take(inverse, axis=1)

    return lookup


def _lookup_values(
    requested_keys: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    if not len(keys):
        return np.zeros((len(values), len(requested_keys)), np.int64)
    idx = np.minimum(np.searchsorted(keys, requested_keys), len(keys) - 1)
    return values.take(idx, axis=1) * (keys[idx] == requested_keys)


def _group_by_shard(
    keys: np.ndarray, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the shard id and key indices for each shard that has at least one of the keys."""
    shard_ids = (keys % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard_ids, kind="stable")
    for idx in np.split(order, _run_starts(shard_ids[order]))[1:]:
        yield int(shard_ids[idx[0]]), idx


def _sum_table_by_key(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, *values = (column.to_numpy() for column in table.columns)
    return _sum_by_key(keys, np.stack(values))


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    starts = _run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(
        values.take(order, axis=1), starts, 1, np.int64
    )


def _run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.append(len(sorted_keys) > 0, sorted_keys[1:] != sorted_keys[:-1])
    )


def _pack_values(values: np.ndarray) -> bytes:
    downcast = values.astype(np.min_scalar_type(values.max()))
    return bytes([downcast.itemsize]) + downcast.tobytes()


def _unpack_values(data: bytes, n_values: int) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1).reshape(n_values, -1)


def _batch_by_size(items: Iterable, size_fn: Callable, min_size: int) -> Iterator[list]:
    batch, size = [], 0
    for item in items:
        batch.append(item)
        if (size := size + size_fn(item)) >= min_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _to_message_batches(
    rows: Iterable[tuple[int, int, bytes]],
) -> Iterator[pa.RecordBatch]:
    for batch in _batch_by_size(rows, lambda row: len(row[2]), 1 << 20):
        yield pa.record_batch(
            [*map(pa.array, zip(*batch, strict=True))], ["block", "shard", "data"]
        )


def _iter_messages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, bytes]]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values(), strict=True)
