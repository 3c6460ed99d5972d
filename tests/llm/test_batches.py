"""Tests that converting Arrow columns to Python values matches Arrow's built-in conversion."""

import pyarrow as pa
import pytest

from tallybook.llm.batches import python_values

COLUMNS = [
    [2**63 - 1, -(2**63), 0, 7],
    [2**63 - 1, None, 0, 7],
    [b"a\x00", None, b"", b"\xff"],
    ["é", None, "", "b"],
    [[[1, 2], []], [], [[2**62 + 1]], [[4], [5, 6]]],
    [[[1, None]], None, [None, [3]], [[2**62 + 1]]],
    [[{"start": 1}], [], [None], [{"start": None}]],
]


@pytest.mark.parametrize("values", COLUMNS)
def test_preserves_values_and_types_for_every_slice(values):
    for start in range(len(values) + 1):
        for end in range(start, len(values) + 1):
            assert repr(python_values(pa.array(values)[start:end])) == repr(
                values[start:end]
            )
