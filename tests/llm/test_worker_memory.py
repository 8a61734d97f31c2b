"""Tests that a Python worker releases unused Arrow memory when a task finishes."""

from unittest.mock import Mock

import pyarrow as pa

from tillwise.llm.frames import map_batches


def test_unused_memory_is_released_after_the_last_batch(spark, monkeypatch):
    mock_df = Mock(sparkSession=spark)
    mock_pool = Mock()
    map_batches(mock_df, lambda batch: [{"id": batch["id"]}], "id long")
    map_partition = mock_df.mapInArrow.call_args.args[0]
    monkeypatch.setattr(pa, "default_memory_pool", lambda: mock_pool)
    batches = [pa.record_batch({"id": [1, 2]})] * 2
    assert list(map_partition(iter(batches))) == batches
    mock_pool.release_unused.assert_called_once_with()
