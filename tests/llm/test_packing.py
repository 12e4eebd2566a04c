"""Tests for tokenization against the reference tokenizer, and for evolutionary bin packing."""

import itertools
import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_conflicting_columns
from tests.support import assert_rows_equal, read_pandas
from trialworks.llm import queries
from trialworks.llm.bin_evolution import Island
from trialworks.llm.packing import (
    PackingSettings,
    migrate_elites,
    pack_pieces,
    build_training_sequences,
)
from trialworks.llm.token_pieces import Encoder, tokenize_into_pieces
from trialworks.sources.tables import create_local_dataframe

TEXT_FRAGMENTS = [
    *" \n\t\x0b\x01\x1c\u00a0\u0301😀ΣİJ\u030c'.",
    "s",
    "Word",
    "42",
    "<|endoftext|>",
]


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, chunk in enumerate(itertools.batched(token_ids, 2048)):
            yield doc_id, piece_index, piece_index * 2048, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def get_sequence_lengths(packed_rows):
    """Return the sorted sequence lengths, asserting that each sequence's pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    return sorted(sequence_lengths.values())


def make_triplet_lengths(n_bins):
    """Generate triplets that exactly fill `n_bins` bins of size 100, an optimum best fit misses."""
    rng = random.Random(0)
    pairs = [(rng.randint(38, 48), rng.randint(25, 27)) for _ in range(n_bins)]
    return sorted((n for pair in pairs for n in (*pair, 100 - sum(pair))), reverse=True)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    rng = random.Random(0)
    encoder = Encoder(tokenizer, max_remembered=2000)
    for _ in range(300):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25))) for _ in range(3)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        token_ids, counts = encoder.encode([text.encode() for text in texts])
        assert [
            chunk.tolist() for chunk in np.split(token_ids, np.cumsum(counts)[:-1])
        ] == expected


def test_crossover_assigns_each_item_once_within_bin_capacity():
    lengths = np.array(make_triplet_lengths(20))
    island = Island(lengths, 100, seed=[0])
    for receiver, donor in itertools.permutations(
        island.evolve([], size=6, n_children=0), 2
    ):
        bin_loads = np.bincount(island.cross(receiver, donor), lengths)
        assert (
            bin_loads.sum() == lengths.sum()
            and 0 < bin_loads.min() <= bin_loads.max() <= 100
        )


def test_crossover_improves_on_initial_population():
    island = Island(np.array(make_triplet_lengths(60)), 100, seed=[0])
    initial_population = island.evolve([], size=8, n_children=0)
    assert (
        island.evolve(initial_population, size=8, n_children=1500)[0].max()
        < initial_population[0].max()
    )


def test_only_elites_migrate_to_next_island(spark):
    rows = [(0, i, rank == 0, [i, rank]) for i in range(3) for rank in range(2)]
    schema = "shard long, island int, is_elite boolean, packing array<int>"
    expected = [(0, i, sorted([[i, 0], [i, 1], [(i - 1) % 3, 0]])) for i in range(3)]
    assert_rows_equal(
        migrate_elites(create_local_dataframe(spark, rows, schema), n_islands=3),
        expected,
    )


def test_island_model_outperforms_best_fit_decreasing(spark):
    lengths = make_triplet_lengths(120)
    (best_fit,) = Island(np.array(lengths), 100, seed=[0]).evolve(
        [], size=1, n_children=0
    )
    pieces_df = create_local_dataframe(
        spark, [(length,) for length in lengths], "length long"
    )
    sequence_lengths = get_sequence_lengths(
        pack_pieces(pieces_df, PackingSettings(capacity=100, shard_size=180)).collect()
    )
    assert sum(sequence_lengths) == sum(lengths) and max(sequence_lengths) <= 100
    assert len(sequence_lengths) < best_fit.max() + 1 - 5


def test_packs_edge_case_lengths_and_preserves_extra_columns(spark):
    pieces_df = create_local_dataframe(
        spark, [(None,), (0,), (4,), (4,), (8,), (11,)], "length int"
    )
    packed_rows = pack_pieces(
        with_conflicting_columns(pieces_df), PackingSettings(capacity=8)
    ).collect()
    assert len(packed_rows) == 6 and get_sequence_lengths(packed_rows) == [8, 8, 11]
    assert {row.item for row in packed_rows} == {"extra"}


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    edge_case_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    packed_df = pack_pieces(tokenize_into_pieces(edge_case_df, tokenizer_path()))
    pieces = packed_df.collect()
    assert_rows_equal([row[:5] for row in pieces], expected_pieces(EDGE_CASE_ROWS))
    sequences = {
        row.sequence_id: row.ids
        for row in build_training_sequences(packed_df).collect()
    }
    for row in pieces:
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids
    assert max(get_sequence_lengths(pieces)) == 2048


def test_query_sequence_count_is_within_one_of_lower_bound(spark, small_tables):
    packed_rows = queries.packed_pieces(spark, small_tables).collect()
    expected = expected_pieces(
        read_pandas(small_tables, "documents").itertuples(index=False)
    )
    assert_rows_equal(
        [row[:5] for row in packed_rows],
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    sequence_lengths = get_sequence_lengths(packed_rows)
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 1
    )


def test_empty_input_returns_no_pieces(spark):
    assert queries.build_packing_layout(make_documents(spark, [])).isEmpty()
