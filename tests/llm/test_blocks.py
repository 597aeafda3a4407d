"""Tests for packed arrays, sort keys and scratch tables."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from skyledger.llm.arrays import KeyGroups, argsort_hashes
from skyledger.llm.blocks import make_block_row, read_blocks
from skyledger.llm.scratch import ScratchSpace
from skyledger.llm.sort_keys import argsort_keys, key_type, make_keys, pad_keys


def test_block_round_trip_preserves_arrays():
    arrays = {
        "ascending": np.array([-(2**63), -1, 0, 2**63 - 1]),
        "hashes": np.array([2**64 - 1, 0, 5], np.uint64),
        "floats": np.array([0.1, -np.inf]),
        "mask": np.array([False, True]),
        "empty": np.empty(0, np.int32),
    }
    (block,) = read_blocks(make_block_row(7, arrays))
    (block,) = read_blocks(block.updated({"extra": np.arange(3)}, without=["mask"]))
    assert (
        block.number == 7
        and "mask" not in block
        and block["extra"].tolist() == [0, 1, 2]
    )
    for name in arrays.keys() - {"mask"}:
        np.testing.assert_array_equal(block[name], arrays[name], strict=True)


def test_sorts_hashes_differing_only_in_low_bits():
    hashes = np.random.default_rng(0).integers(0, 50, 1000).astype(np.uint64)
    np.testing.assert_array_equal(
        argsort_hashes(hashes), np.argsort(hashes, kind="stable")
    )


@pytest.mark.parametrize(
    "widths", [(1,), (8, 8, 8), (25, 15, 15, 15, 15), (40, 40, 40, 40)]
)
@pytest.mark.parametrize("count", [0, 1, 3000])
def test_keys_sort_lexicographically(widths, count):
    rng = np.random.default_rng(1)
    fields = [(rng.choice(rng.integers(0, 2**bits, 4), count), bits) for bits in widths]
    expected = np.lexsort([values for values, _ in reversed(fields)])
    np.testing.assert_array_equal(
        argsort_keys(make_keys(fields), sum(widths)), expected
    )


@pytest.mark.parametrize(
    "widths", [(8, 8), (32, 32), (32, 32, 8), (21,) * 4, (40,) * 4, (64, 64)]
)
def test_truncating_keys_for_shuffle_preserves_bits_and_groups(widths):
    rng, bits = np.random.default_rng(2), sum(widths)
    choices = [np.array([0, 1, 2**w - 1], np.min_scalar_type(2**w - 1)) for w in widths]
    columns = [rng.choice(values, 500) for values in choices]
    rows = list(zip(*(values.tolist() for values in columns)))
    keys = make_keys(list(zip(columns, widths)))
    truncated_keys = keys.astype(key_type(bits))

    expected_bits = [
        "".join(f"{value:0{w}b}" for value, w in zip(row, widths)) for row in rows
    ]
    actual_bits = np.unpackbits(keys.view(np.uint8)).reshape(len(keys), -1).astype(str)
    assert list(map("".join, actual_bits)) == [
        row.ljust(8 * keys.itemsize, "0") for row in expected_bits
    ]
    np.testing.assert_array_equal(pad_keys(truncated_keys), keys, strict=True)
    for key_array in (keys, truncated_keys):
        groups = KeyGroups(key_array, argsort_keys(key_array, bits))
        assert [rows[index] for index in groups.firsts] == sorted(set(rows))


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchSpace(spark) as scratch:
        table = scratch.store(spark.range(3), "numbers")
        table_dir = Path(urlparse(table.inputFiles()[0]).path).parent
        assert table.count() == 3
    assert not table_dir.exists() and table_dir.parent.exists()
