import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartmill.llm.arrays import lengths_to_offsets, rank_rows, slices
from cartmill.llm.texts import split_words

VALUES = st.sampled_from([0, 1, 255, 2**31, 2**62 + 1, 2**63, 2**64 - 1])


@settings(deadline=None)
@given(st.lists(st.tuples(VALUES, VALUES, VALUES), max_size=40))
def test_rank_equals_count_of_smaller_rows(rows):
    columns = np.array(rows, np.uint64).reshape(-1, 3).T
    assert rank_rows(columns).tolist() == [
        sum(other < row for other in rows) for row in rows
    ]


@settings(deadline=None)
@given(st.lists(st.text(" \t\nAbÉ\x00 "), min_size=1, max_size=6))
def test_split_words_matches_per_text_split(texts):
    encoded = [text.encode() for text in texts]
    words = split_words(pa.array([b"sliced off", *encoded], pa.binary())[1:])
    tokens = words.distinct.take(words.codes).to_pylist()
    rows = [
        tokens[start:end]
        for start, end in zip(words.offsets[:-1], words.offsets[1:], strict=True)
    ]
    assert rows == [text.lower().split() for text in encoded]


def test_oversized_row_gets_its_own_slice():
    row_slices = slices(
        lengths_to_offsets([2, 2, 9, 0, 1, 1, 1]), most_values=4, most_rows=3
    )
    assert [(rows.start, rows.stop) for rows in row_slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]
