import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsift.llm.batches import rebatch_by_size, concat_ranges


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.none() | st.text("ab", max_size=50))), st.integers(1, 200))
def test_rebatch_preserves_rows_and_respects_size_limit(text_batches, limit):
    batches = (
        pa.record_batch({"text": pa.array(texts, pa.string())})
        for texts in text_batches
    )
    actual = [
        batch["text"].to_pylist() for batch in rebatch_by_size(batches, "text", limit)
    ]
    assert sum(actual, []) == sum(text_batches, [])
    assert all(
        len(batch) == 1 or len("".join(filter(None, batch))) <= limit
        for batch in actual
    )


def test_concat_ranges():
    assert concat_ranges(np.array([5, 0, 2]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        2,
        3,
        4,
    ]
