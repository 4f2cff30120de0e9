"""Tests for slicing Arrow record batches, using synthetic text."""

from unittest.mock import Mock

import pyarrow as pa
import pytest

from stockwright.llm.batches import slice_batches


@pytest.mark.parametrize("name", ["default_memory_pool", "system_memory_pool"])
def test_releases_unused_memory_after_last_slice(monkeypatch, name):
    batch = pa.record_batch({"text": ["one", "two", "three"]})
    pool = Mock()
    monkeypatch.setattr(pa, name, lambda: pool)
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches([batch, batch], slice_bytes=8)
    ]
    assert slices == [["one", "two"], ["three"]] * 2
    pool.release_unused.assert_called_once()
