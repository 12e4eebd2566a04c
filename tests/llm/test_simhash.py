"""Test SimHash fingerprints, the grid join and connected components against brute force."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import settings as trial_settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, read_pandas
from trialworks.llm import queries
from trialworks.llm.components import EDGE_SCHEMA, find_component_roots
from trialworks.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
    text_fingerprints,
)
from trialworks.llm.span_hashes import xxh64_spans
from trialworks.session import default_settings
from trialworks.sources.tables import create_local_dataframe

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n\t", "\x0b", "\x00", "\x1c", "a", "Z", "É", "12345678", "so " * 300]
)


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2)) if words]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def cluster_fingerprints(fingerprints, max_distance=2):
    groups = {bits: {bits} for bits in fingerprints}
    for left, right in itertools.combinations(groups, 2):
        if (left ^ right).bit_count() <= max_distance and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def expected_components(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    groups = cluster_fingerprints(bits for _, bits in fingerprints)
    for doc_id, bits in fingerprints:
        ids = [
            other_id
            for other_id, other_bits in fingerprints
            if other_bits in groups[bits] and other_id is not None
        ]
        yield doc_id, bits, min(ids, default=None)


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
def test_span_hashes_match_xxhash_for_all_lengths(seed):
    data = random.Random(0).randbytes(70)
    spans = list(itertools.combinations_with_replacement(range(len(data) + 1), 2))
    expected = [xxhash.xxh64_intdigest(data[start:end], seed) for start, end in spans]
    assert xxh64_spans(data, *np.array(spans).T, seed).tolist() == expected


@trial_settings(database=None, deadline=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=20).map("".join), min_size=1, max_size=6)
)
def test_fingerprint_is_independent_of_other_texts_in_batch(texts):
    actual = text_fingerprints([text.encode() for text in texts], shingle_words=3)
    assert actual.tolist() == [signed(reference_simhash(text)) for text in texts]


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(),
        SimHashSettings(block_size=4),
        SimHashSettings(max_distance=3, segment_bits=16, block_size=50),
    ],
    ids=["usual", "crowded cells", "wide segments"],
)
def test_grid_join_components_match_brute_force(spark, settings):
    rng, fingerprints = random.Random(0), set()
    for bits in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]:
        for _ in range(12):
            fingerprints.add(bits)
            positions = rng.choice([range(64), [0, 1, 2, 3, 61, 62, 63]])
            bits ^= sum(1 << i for i in rng.sample(positions, rng.randint(1, 4)))
    # These fingerprints have one bit set per bit pair, so they all map to the same grid point.
    fingerprints |= {
        int("".join(rng.choices(["01", "10"], k=8)) + "01" * 24, 2) for _ in range(40)
    }
    df = create_local_dataframe(
        spark, [(signed(bits),) for bits in fingerprints], "fingerprint long"
    )
    groups = cluster_fingerprints(fingerprints, settings.max_distance)
    expected = [
        (signed(bits), min(map(signed, group))) for bits, group in groups.items()
    ]
    roots = find_component_roots(find_spanning_edges(df, settings))
    assert_rows_equal(roots, [(node, root) for node, root in expected if node != root])


def test_long_chains_and_large_stars_are_merged_across_partitions(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (-5, -5),
    ]
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots = find_component_roots(
            create_local_dataframe(spark, edges * 2, EDGE_SCHEMA)
        )
    star = [(node, 1000) for node in [*range(1001, 1200), 2000]]
    assert_rows_equal(roots, [*((node, 0) for node in range(1, 300)), *star])


def test_near_duplicates_query_matches_brute_force(spark, small_tables):
    rows = read_pandas(small_tables, "documents").itertuples(index=False)
    expected = [
        (doc_id, f"{bits:016x}", min_id)
        for doc_id, bits, min_id in expected_components(rows)
    ]
    assert_rows_equal(queries.near_duplicates(spark, small_tables), expected)


def test_assigns_group_to_every_edge_case_row(spark):
    groups = find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    )
    expected = expected_components(EDGE_CASE_ROWS)
    assert_rows_equal(
        groups, [(doc_id, signed(bits), min_id) for doc_id, bits, min_id in expected]
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    original = generate_text(9, 1000, n_kinds=5000)
    variants = (f"{original} {generate_text(n, n)}" for n in range(1, 30))
    near_duplicate = next(
        text
        for text in variants
        if 0 < (reference_simhash(text) ^ reference_simhash(original)).bit_count() < 3
    )
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (21, original),
            (20, near_duplicate),
            (None, original.upper()),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs := with_conflicting_columns(docs))
    rows = docs.collect()
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df, [rows[i] for i in (0, 3, 4, 5, 6, 7, 8, 10, 11, 12, 14)]
    )


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
