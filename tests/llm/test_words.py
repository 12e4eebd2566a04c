"""Test word hashing, sorted hash arrays and top-k key selection."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal
from trialworks.llm import words
from trialworks.llm.counting import ITEM_BITS, filter_most_frequent
from trialworks.llm.hash_arrays import SortedHashArray
from trialworks.llm.words import Words, iter_text_chunks
from trialworks.sources.tables import create_local_dataframe

BYTE_FRAGMENTS = st.sampled_from(
    [b" ", b"\n", b"\x0c", b"\x00", b"\x0e", b"a", b"\xc3\xa9", b"12345678"]
)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(BYTE_FRAGMENTS, max_size=30).map(b"".join), min_size=1, max_size=5
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    actual = Words.of(texts)
    expected = [word for text in texts for word in text.split()]
    assert actual.counts.tolist() == [len(text.split()) for text in texts]
    assert [
        actual.joined[a:b] for a, b in zip(actual.starts, actual.ends, strict=True)
    ] == expected
    pairs = set(zip(expected, actual.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(actual.hashes.tolist()))
    assert len(actual.windows(3)[0]) == sum(
        max(0, len(text.split()) - 2) for text in texts
    )


def test_chunking_never_splits_a_text(monkeypatch):
    monkeypatch.setattr(words, "CHUNK_BYTES", 4)
    chunks = [
        texts
        for _, texts in iter_text_chunks(pa.array([b"ab", b"", b"cd", b"longer", b"e"]))
    ]
    assert chunks == [[b"ab", b"", b"cd"], [b"longer"], [b"e"]]


@settings(database=None, deadline=None)
@given(st.sets(st.integers(-300, 300)))
def test_sorted_hash_array_lookup_returns_value_or_default(keys):
    key_array = np.array(list(keys), np.int64)
    actual = SortedHashArray(key_array, 2 * key_array, default=1)[np.arange(-300, 301)]
    assert actual.tolist() == [
        2 * key if key in keys else 1 for key in range(-300, 301)
    ]


def test_filter_most_frequent_keeps_or_drops_tied_keys_together(spark):
    other_group_key = 2 << ITEM_BITS
    counts = create_local_dataframe(
        spark, [(1, 9), (2, 5), (3, 5), (other_group_key, 1)], "key long, n long"
    )
    assert_rows_equal(filter_most_frequent(counts, 2), [(1, 9)])
    assert_rows_equal(
        filter_most_frequent(counts, 2, per_group=True), [(1, 9), (other_group_key, 1)]
    )
    assert filter_most_frequent(counts, 3).count() == 3
