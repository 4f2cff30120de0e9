"""Compare UnitIndex lookups with a Python dict."""

import random

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from stockwright.llm.unit_index import MISSING, UnitIndex

NUMBERS = st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)
# These words share a length, prefix and suffix, so their index keys collide.
SHARED_AFFIX_WORDS = st.text("ab", min_size=2, max_size=2).map(
    "beginning{}and ending".format
)
WORDS = st.text(max_size=12) | st.text("a\0", max_size=10) | SHARED_AFFIX_WORDS


def assert_index_lookups(
    indexed_units: list, extra_units: list, dtype: pa.DataType
) -> None:
    positions = {unit: i for i, unit in enumerate(indexed_units)}
    queries = extra_units + indexed_units[::-1]
    actual = UnitIndex(pa.array(indexed_units, dtype)).find(pa.array(queries, dtype))
    assert actual.tolist() == [positions.get(unit, MISSING) for unit in queries]


@settings(deadline=None, database=None)
@given(st.lists(NUMBERS, unique=True), st.lists(NUMBERS))
def test_integer_lookups(indexed_units, extra_units):
    assert_index_lookups(indexed_units, extra_units, pa.int64())


@settings(deadline=None, database=None)
@given(st.lists(WORDS, unique=True), st.lists(WORDS))
@example([], ["", "a"])
@example([""], ["\0"])
def test_string_lookups(indexed_units, extra_units):
    assert_index_lookups(indexed_units, extra_units, pa.string())


def test_large_index_with_multiple_hash_tables():
    numbers = random.Random(3).sample(range(2**40), 60_000)
    assert_index_lookups(numbers[:50_000], numbers[50_000:], pa.int64())
    words = [f"{number:x}" for number in numbers]
    assert_index_lookups(words[:50_000], words[50_000:], pa.string())
