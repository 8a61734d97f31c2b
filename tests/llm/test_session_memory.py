"""Tests that the session's JVM releases unused native memory after each materialization."""

import sys
from unittest.mock import Mock

from tillwise.llm import frames


def test_native_memory_is_trimmed_after_materialization(spark, monkeypatch):
    monkeypatch.setattr(
        frames, "trim_native_memory", Mock(wraps=frames.trim_native_memory)
    )
    assert frames.materialize_to_scratch(spark.range(3)).count() == 3
    frames.trim_native_memory.assert_called_once_with(spark)
    assert sys.platform != "linux" or "trim" in frames.trim_native_memory(spark).lower()


def test_trim_is_a_noop_when_the_jvm_command_is_unavailable(spark, monkeypatch):
    monkeypatch.setattr(frames, "_JVM_COMMANDS", "tillwise:type=Absent")
    assert frames.trim_native_memory(spark) is None
