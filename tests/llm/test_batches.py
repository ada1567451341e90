"""Test the Arrow batch helpers against a pure Python reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from trendloom.llm.batches import lookup_row_indices

distinct_keys = st.lists(st.text("abé ", max_size=3), unique=True)


@settings(deadline=None, database=None)
@given(distinct_keys, distinct_keys)
def test_lookup_returns_row_indices_across_chunks(keys, lookup_keys):
    table_keys = pa.chunked_array([keys[:2], keys[2:]], pa.string())
    indices = lookup_row_indices(table_keys, pa.array(lookup_keys, pa.string()))
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in lookup_keys
    ]
