"""A corpus stored as blocks of hashed words, with aggregation by key across blocks.

A *block* holds a few megabytes of text in one language. It sends each distinct key once to the
*shard* that owns that key range, and the responses are stored with the block as a named *topic*. A
single shuffle therefore both aggregates and looks up the keys, with no skew from hot keys. Three
things limit disk usage. Results omit the keys, since a block can recompute them. Blocks and results
share the same bucketing, so combining them needs no shuffle. Keys are shuffled in sequential
*waves*, whose shuffle files are removed as soon as the wave finishes.

Keys are aggregated only within a language. A block recomputes all its keys for every wave it takes
part in, so each language is assigned to a single wave whenever it fits.
"""

from __future__ import annotations

import gc
import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length
from pyspark.sql.types import StructType

from trialworks.functions.sql import literal, alias_columns
from trialworks.llm.byte_planes import (
    Rows,
    bundled,
    n_columns,
    narrowed,
    packed,
    packed_flagged,
    pack_parts,
    delta_encode,
    unbundled,
    unpacked,
    unpack_with_flags,
)
from trialworks.llm.counting import N_GROUPS
from trialworks.llm.shorthand import encode_hashes, build_hash_dictionary, decode_hashes
from trialworks.llm.words import HashedWords, Words
from trialworks.sources.tables import repartition_by_bucket, materialize_bucketed

BLOCK_BYTES = 4 << 20
BLOCKS_PER_BUCKET = 16
WORDS_PER_SHARD = 2 << 20
MIN_WORDS_PER_WAVE = 8 << 20

# Built-in topics of every block: its encoded words and the rows stored with them.
VOCABULARY, ROWS = "vocabulary", "rows"
WORD_TOPICS = (VOCABULARY, "word_ids", "texts")

# Per-row overhead added to the text size, so that empty texts also count towards the block size.
_ROW_BYTES = 32
_MESSAGE_SCHEMA = "block long, shard long, data binary"


@dataclass(frozen=True)
class Block:
    """The requested topics of one block. ``number % N_GROUPS`` is its language index."""

    number: int
    topics: Mapping[str, list[bytes]]
    shorthand: np.ndarray

    @property
    def language(self) -> int:
        return self.number % N_GROUPS

    @cached_property
    def vocabulary(self) -> np.ndarray:
        """The hashes of the distinct words."""
        return decode_hashes(self.topics[VOCABULARY][0], self.shorthand)

    @cached_property
    def word_ids(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self.note("word_ids")[0].astype(np.int64)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The word count of each text."""
        return self.note("texts")[0].astype(np.int64)

    @cached_property
    def words(self) -> HashedWords:
        text_indices = np.repeat(
            np.arange(len(self.lengths), dtype=np.int32), self.lengths
        )
        return HashedWords(
            self.vocabulary.take(self.word_ids), text_indices, self.lengths
        )

    @cached_property
    def marks(self) -> np.ndarray:
        return self.note("texts")[1].astype(np.int64)

    def rows(self) -> pa.RecordBatch:
        return pa.ipc.open_stream(self.topics[ROWS][0]).read_next_batch()

    def note(self, topic: str) -> Rows:
        """Decode a topic into integer rows, each in the narrowest dtype that fits."""
        return unpacked(*self.topics[topic])

    def sums(self, topic: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows stored by ``with_sums`` and a mask of the keys this block owns."""
        return unpack_with_flags(*self.topics[topic])


# Returns one or more keys (unsigned hashes, duplicates allowed) and rows with one integer per key.
EmitFn = Callable[[Block], tuple[np.ndarray, Rows]]
RowProjector = Callable[[pa.RecordBatch, Words], pa.RecordBatch]


@dataclass(frozen=True)
class Corpus:
    """Materialized blocks, by topic. Methods read only the topics listed in ``input_topics``.

    ``n_words`` and ``n_entries`` are the per-language totals of block sizes and vocabulary sizes.
    """

    topics: Mapping[str, Sequence[DataFrame]]
    n_buckets: int
    n_words: np.ndarray
    n_entries: np.ndarray
    shorthand: Broadcast

    @classmethod
    def of(cls, texts: DataFrame, keep: RowProjector | None = None) -> Corpus:
        """Build a corpus from rows of binary ``text``, ``language`` index and positive ``mark``.

        ``keep`` builds a block's ``ROWS`` topic from its input rows (all columns) and their words.
        """
        n_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
        n_cores = texts.sparkSession.sparkContext.defaultParallelism
        n_blocks = 1 + n_bytes // BLOCK_BYTES
        n_buckets = max(2 * min(n_cores, n_blocks), n_blocks // BLOCKS_PER_BUCKET)
        topics = [*WORD_TOPICS, ROWS]
        hash_dictionary = build_hash_dictionary(texts, n_bytes)
        stats_schema = "block long, n_words long, n_entries long"
        blocks = texts.sortWithinPartitions("language", "mark").mapInArrow(
            lambda batches: _with_memory_cleanup(
                _encode_blocks(batches, keep, hash_dictionary.value)
            ),
            ", ".join([stats_schema, *(f"{topic} binary" for topic in topics)]),
        )
        bucketed_df = materialize_bucketed(
            repartition_by_bucket(blocks, "block", n_buckets), "block", n_buckets
        )
        tables = {
            topic: [_to_topic_rows(bucketed_df, topic, "0L", topic)] for topic in topics
        }
        language_totals = bucketed_df.groupBy(col("block") % N_GROUPS).sum(
            "n_words", "n_entries"
        )
        totals = np.zeros((2, N_GROUPS), np.int64)
        for language, *sums in language_totals.collect():
            totals[:, language] = sums
        return cls(tables, n_buckets, *totals, hash_dictionary)

    def map(
        self,
        func: Callable[[Block], pa.RecordBatch],
        schema: StructType | str,
        input_topics: Sequence[str],
        languages: Sequence[int] | None = None,
    ) -> DataFrame:
        hash_dictionary = self.shorthand

        def apply_to_block(parts: pa.Table) -> pa.Table:
            parts = parts.sort_by("shard").to_pydict()
            topics = {}
            for topic, data in zip(parts["topic"], parts["data"], strict=True):
                topics.setdefault(topic, []).append(data)
            return pa.table(
                func(Block(parts["number"][0], topics, hash_dictionary.value))
            )

        parts = reduce(
            DataFrame.union, (df for name in input_topics for df in self.topics[name])
        )
        if languages is not None:
            parts = parts.filter((col("number") % N_GROUPS).isin(*languages))
        return parts.groupBy("number").applyInArrow(apply_to_block, schema)

    def with_note(
        self, topic: str, func: Callable[[Block], Rows], input_topics: Sequence[str]
    ) -> Corpus:
        """Add a topic of integer rows computed independently for each block."""
        results = self.map(
            lambda block: _to_message_batch([(block.number, 0, packed(func(block)))]),
            _MESSAGE_SCHEMA,
            input_topics,
        )
        bucketed_df = materialize_bucketed(results, "block", self.n_buckets)
        return replace(
            self, topics={**self.topics, topic: [_to_topic_rows(bucketed_df, topic)]}
        )

    def with_sums(
        self,
        topic: str,
        emit: EmitFn,
        input_topics: Sequence[str],
        n_keys: np.ndarray,
        n_waves: float = 1,
    ) -> Corpus:
        """Add a topic of each row's language-wide sums for a block's distinct keys, in key order.

        Exactly one of the blocks that emit a key *owns* it. ``n_keys`` is an upper bound on the
        number of keys each language emits.
        """
        spec = _AggregationSpec(_sum_by_key, _respond_with_sums, packed_flagged)
        return self._pooled(topic, emit, input_topics, n_keys, n_waves, spec)

    def with_repeats(
        self, topic: str, emit: EmitFn, input_topics: Sequence[str]
    ) -> Corpus:
        """Add a topic flagging keys with a total count above one, in key order. Uses one wave."""
        spec = _AggregationSpec(_sum_by_key, _flag_duplicate_keys, packed)
        return self._pooled(topic, emit, input_topics, self.n_words, 1, spec)

    def with_winners(
        self,
        topic: str,
        emit: EmitFn,
        input_topics: Sequence[str],
        n_keys: np.ndarray,
        n_waves: float,
    ) -> Corpus:
        """Add a topic flagging keys whose minimum this block is the first to emit, in key order."""
        spec = _AggregationSpec(_min_by_key, _flag_min_per_key, packed)
        return self._pooled(topic, emit, input_topics, n_keys, n_waves, spec)

    def _pooled(
        self,
        topic: str,
        emit: EmitFn,
        input_topics: Sequence[str],
        n_keys: np.ndarray,
        n_waves: float,
        spec: _AggregationSpec,
    ) -> Corpus:
        n_waves = min(n_waves, 1 + int(self.n_words.sum()) // MIN_WORDS_PER_WAVE)

        def run_wave(shard_ranges: Mapping[int, _ShardRange]) -> DataFrame:
            def build_requests(block: Block) -> pa.RecordBatch:
                return _build_shard_requests(
                    block.number, *emit(block), spec.merge, shard_ranges[block.language]
                )

            n_shards = (
                sum(len(shard_range.shards) for shard_range in shard_ranges.values())
                or 1
            )
            responses = (
                self.map(build_requests, _MESSAGE_SCHEMA, input_topics, [*shard_ranges])
                .repartitionById(min(n_shards, 2 * self.n_buckets), expr("int(shard)"))
                .sortWithinPartitions("shard", "block")
                .mapInArrow(
                    lambda batches: _with_memory_cleanup(
                        _answer_shard_requests(batches, spec.answer)
                    ),
                    _MESSAGE_SCHEMA,
                )
            )
            results = (
                repartition_by_bucket(responses, "block", self.n_buckets)
                .sortWithinPartitions("block", "shard")
                .mapInArrow(
                    lambda batches: _merge_responses_by_block(batches, spec.pack),
                    _MESSAGE_SCHEMA,
                )
            )
            return _to_topic_rows(
                materialize_bucketed(results, "block", self.n_buckets), topic
            )

        return replace(
            self,
            topics={
                **self.topics,
                topic: [*map(run_wave, _plan_waves(n_keys, n_waves))],
            },
        )


@dataclass(frozen=True)
class _ShardRange:
    """The range of a language's ``n_shards`` in one wave, with global ids starting at ``first``."""

    shards: range
    n_shards: int
    first: int


@dataclass(frozen=True)
class _AggregationSpec:
    """An aggregation's map-side combiner, per-shard response function and result serializer."""

    merge: Callable[[np.ndarray, Rows], tuple[np.ndarray, Rows]]
    answer: Callable[[np.ndarray, Rows], Rows]
    pack: Callable[[Rows], bytes]


def first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of each distinct key's first occurrence, in ascending key order."""
    order, is_first = _argsort_with_run_starts(keys)
    return order.compress(is_first)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``first_occurrence_indices`` and the inverse index mapping each key to its group."""
    order, is_first = _argsort_with_run_starts(keys)
    group_ids = is_first.astype(np.int64)
    group_ids[:1] = 0
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(group_ids, out=group_ids)
    del group_ids
    return order.compress(is_first), inverse


def sum_by_index(group_ids: np.ndarray, rows: Rows, n_groups: int) -> Rows:
    """Sum the values of each row by group id."""
    sums = []
    for row in rows:
        idx = (
            np.flatnonzero(row != 0)
            if 2 * np.count_nonzero(row) < len(row)
            else slice(None)
        )
        sums.append(narrowed(np.bincount(group_ids[idx], row[idx], n_groups)))
    return sums


def argmin_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``factorize_keys``, but return the first index of each key's minimum value."""
    indices, inverse = factorize_keys(keys)
    duplicates = np.flatnonzero(_indices_to_mask(indices, len(keys)) == 0)
    candidates = duplicates[values[duplicates] < values[indices[inverse[duplicates]]]]
    min_values = np.full(len(indices), values.max(initial=0))
    np.minimum.at(min_values, inverse[candidates], values[candidates])
    min_indices = candidates[values[candidates] == min_values[inverse[candidates]]]
    indices[inverse[min_indices]] = len(keys)
    np.minimum.at(indices, inverse[min_indices], min_indices)
    return indices, inverse


def _argsort_with_run_starts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable argsort and a mask, in sorted order, of where each run of equal keys starts.

    Sorting the keys' high bits with their indices packed into the low bits is several times faster
    than ``argsort``. Only adjacent keys that tie on the high bits need a full comparison.
    """
    is_first = np.ones(len(keys), bool)
    if not len(keys):
        return np.empty(0, np.int64), is_first
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    min_key = keys.min()
    if unused_bits := 64 - int(keys.max() - min_key | 1).bit_length():
        order = keys - min_key
        order <<= unused_bits
        order &= ~index_mask
    else:
        order = keys & ~index_mask
    scratch = np.arange(len(keys), dtype=np.uint64)
    order |= scratch
    order.sort()
    np.greater(
        np.bitwise_xor(order[1:], order[:-1], out=scratch[1:]),
        index_mask,
        out=is_first[1:],
    )
    del scratch
    order &= index_mask
    order = order.view(np.int64)
    ties = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
    tied_keys = keys.take(order.take(ties))
    if (tied_keys[1:] < tied_keys[:-1]).any():
        tie_order = np.argsort(tied_keys, kind="stable")
        order[ties], tied_keys = order[ties[tie_order]], tied_keys[tie_order]
    is_first[ties[1:].compress(tied_keys[1:] != tied_keys[:-1])] = True
    return order, is_first


def _to_topic_rows(
    df: DataFrame, topic: str, shard: str = "shard", data: str = "data"
) -> DataFrame:
    """Project to the topic schema. A union only preserves bucketing if the key is renamed."""
    columns = alias_columns(
        number="block", topic=literal(topic), shard=shard, data=data
    )
    return df.select(*columns)


def _sum_by_key(keys: np.ndarray, rows: Rows) -> tuple[np.ndarray, Rows]:
    first_indices, inverse = factorize_keys(keys)
    return keys.take(first_indices), sum_by_index(inverse, rows, len(first_indices))


def _respond_with_sums(keys: np.ndarray, rows: Rows) -> Rows:
    first_indices, inverse = factorize_keys(keys)
    sums = sum_by_index(inverse, rows, len(first_indices))
    return [
        *(row.take(inverse) for row in sums),
        _indices_to_mask(first_indices, len(keys)),
    ]


def _flag_duplicate_keys(keys: np.ndarray, rows: Rows) -> Rows:
    counts, _ = _respond_with_sums(keys, rows)
    return [counts > 1]


def _min_by_key(keys: np.ndarray, rows: Rows) -> tuple[np.ndarray, Rows]:
    min_indices, _ = argmin_by_key(keys, rows[0])
    return keys.take(min_indices), [rows[0].take(min_indices)]


def _flag_min_per_key(keys: np.ndarray, rows: Rows) -> Rows:
    return [_indices_to_mask(argmin_by_key(keys, rows[0])[0], len(keys))]


def _indices_to_mask(indices: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(size, np.uint8)
    mask[indices] = 1
    return mask


def _with_memory_cleanup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the batches, then release freed memory that a reused Python worker would retain.

    The worker also runs garbage collection after each task, which takes longer than a short task
    unless library objects are excluded with ``gc.freeze``.
    """
    yield from batches
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _encode_blocks(
    batches: Iterator[pa.RecordBatch],
    keep: RowProjector | None,
    hash_dictionary: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for chunk_id, rows in enumerate(
        _chunk_by_language(batches), TaskContext.get().partitionId() << 24
    ):
        words = Words.of(rows["text"].to_pylist())
        first_indices, inverse = factorize_keys(words.hashes)
        # Assign the smallest ids to the most frequent words for better compression.
        by_frequency = np.argsort(-np.bincount(inverse), kind="stable")
        vocabulary = words.hashes[first_indices[by_frequency]]
        ids = np.argsort(by_frequency)[inverse]
        text_metadata = packed([words.counts, rows["mark"].to_numpy()])
        payloads = [
            encode_hashes(vocabulary, hash_dictionary),
            packed([ids]),
            text_metadata,
        ]
        sink = pa.BufferOutputStream()
        if keep:
            projected = keep(rows, words)
            with pa.ipc.new_stream(sink, projected.schema, options=options) as writer:
                writer.write_batch(projected)
        block_id = chunk_id * N_GROUPS + rows["language"][0].as_py()
        fields = {
            "block": block_id,
            "n_words": len(ids) + len(rows),
            "n_entries": len(first_indices) + 1,
        }
        fields |= zip(
            [*WORD_TOPICS, ROWS], [*payloads, sink.getvalue().to_pybytes()], strict=True
        )
        yield pa.RecordBatch.from_pylist([fields])


def _chunk_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows of a language that start in the same ``BLOCK_BYTES`` byte range."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        n_bytes = 0
        base_offsets = np.full(N_GROUPS, np.iinfo(np.int64).max)
        for batch in batches:
            sizes = (
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
            )
            offsets = n_bytes + np.cumsum(sizes) - sizes
            languages = batch["language"].to_numpy()
            np.minimum.at(base_offsets, languages, offsets)
            chunk_keys = (
                offsets - base_offsets[languages]
            ) // BLOCK_BYTES * N_GROUPS + languages
            n_bytes += sizes.sum()
            boundaries = [*np.flatnonzero(np.diff(chunk_keys, prepend=-1)), len(batch)]
            for start, end in itertools.pairwise(boundaries):
                yield chunk_keys[start], batch[start:end]

    for _, group in itertools.groupby(iter_slices(), itemgetter(0)):
        yield from pa.Table.from_batches(
            [rows for _, rows in group]
        ).combine_chunks().to_batches()


def _plan_waves(n_keys: np.ndarray, n_waves: float) -> list[dict[int, _ShardRange]]:
    """Return each wave's shard ranges by language, capped at ``1 / n_waves`` of all keys."""
    capacity = math.ceil(n_keys.sum() / n_waves)
    waves, loads = [{}], [0.0]
    for language in np.argsort(-n_keys, kind="stable")[
        : np.count_nonzero(n_keys)
    ].tolist():
        n_parts = math.ceil(n_keys[language] / capacity)
        part_size = n_keys[language] / n_parts
        shards_per_part, idx = 1 + int(part_size // WORDS_PER_SHARD), -1
        for start in range(0, n_parts * shards_per_part, shards_per_part):
            idx = next(
                (
                    i
                    for i in range(idx + 1, len(waves))
                    if loads[i] + part_size <= capacity
                ),
                len(waves),
            )
            if idx == len(waves):
                waves.append({})
                loads.append(0.0)
            waves[idx][language] = _ShardRange(
                range(start, start + shards_per_part), n_parts * shards_per_part, 0
            )
            loads[idx] += part_size
    # A block sorts its results by shard id, so the ids must increase with its keys.
    next_shard_id = 0
    for shard_ranges in waves:
        for language, shard_range in shard_ranges.items():
            shard_ranges[language] = replace(shard_range, first=next_shard_id)
            next_shard_id += len(shard_range.shards)
    return waves


def _build_shard_requests(
    block: int, keys: np.ndarray, rows: Rows, combine: Callable, share: _ShardRange
) -> pa.RecordBatch:
    """Build one request per non-empty shard, with keys delta-encoded from its lower bound."""
    shards, n_shards = share.shards, share.n_shards
    *lower_bounds, upper_bound = (
        (shard << 64) // n_shards for shard in (*shards, shards.stop)
    )
    lower_bounds = np.array(lower_bounds, np.uint64)
    if len(shards) < n_shards:
        in_range = np.flatnonzero(
            (keys >= lower_bounds[0]) & (keys <= np.uint64(upper_bound - 1))
        )
        keys, rows = keys.take(in_range), [row.take(in_range) for row in rows]
    keys, rows = combine(keys, rows)
    boundaries = np.append(np.searchsorted(keys, lower_bounds), len(keys))
    non_empty = np.flatnonzero(np.diff(boundaries))
    key_deltas = delta_encode(keys)
    starts = boundaries[non_empty]
    ends = boundaries[non_empty + 1]
    key_deltas[starts] = keys[starts] - lower_bounds[non_empty]
    spans = [*zip(starts.tolist(), ends.tolist(), strict=True)]
    payloads = map(bundled, pack_parts([key_deltas], spans), pack_parts(rows, spans))
    return _to_message_batch(
        zip(itertools.repeat(block), (share.first + non_empty).tolist(), payloads)
    )


def _answer_shard_requests(
    batches: Iterator[pa.RecordBatch], respond: Callable
) -> Iterator[pa.RecordBatch]:
    def decode_requests(requests: Iterable[tuple[int, int, bytes]]) -> tuple:
        blocks, key_parts, row_parts = zip(
            *((block, *unbundled(data)) for block, _, data in requests), strict=True
        )
        spans = [
            *itertools.pairwise(
                itertools.accumulate(map(n_columns, key_parts), initial=0)
            )
        ]
        (keys,) = unpacked(*key_parts)
        keys = keys.astype(np.uint64, copy=False)
        for start, end in spans:
            keys[start:end].cumsum(out=keys[start:end])
        return blocks, spans, keys, unpacked(*row_parts)

    for shard, requests in itertools.groupby(_iter_messages(batches), itemgetter(1)):
        blocks, spans, *keys_and_rows = decode_requests(requests)
        responses = zip(blocks, pack_parts(respond(*keys_and_rows), spans), strict=True)
        del keys_and_rows
        yield _to_message_batch((block, shard, data) for block, data in responses)


def _merge_responses_by_block(
    batches: Iterator[pa.RecordBatch], pack: Callable
) -> Iterator[pa.RecordBatch]:
    for block, responses in itertools.groupby(_iter_messages(batches), itemgetter(0)):
        _, shards, payloads = zip(*responses, strict=True)
        yield _to_message_batch([(block, shards[0], pack(unpacked(*payloads)))])


def _to_message_batch(rows: Iterable[tuple[int, int, bytes]]) -> pa.RecordBatch:
    schema = pa.schema({"block": pa.int64(), "shard": pa.int64(), "data": pa.binary()})
    return pa.record_batch([*zip(*rows, strict=True)] or [[], [], []], schema=schema)


def _iter_messages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, bytes]]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values(), strict=True)
