"""Tests that `store` trims the native heap and still succeeds when the JVM does not support trimming."""

import logging
import platform

import pytest

from wardhouse.llm import memory
from wardhouse.llm.frames import store
from wardhouse.sources.scratch import Scratch


def capture_store_log(spark, caplog):
    with caplog.at_level(logging.DEBUG, memory.log.name), Scratch(spark) as scratch:
        assert store(scratch, spark.range(3)).count() == 3
    return caplog.text


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="only this C library can be asked to release memory",
)
def test_store_trims_native_heap(spark, caplog):
    assert "Trim native heap" in capture_store_log(spark, caplog)


def test_store_succeeds_when_jvm_lacks_trim_command(spark, caplog, monkeypatch):
    monkeypatch.setattr(memory, "TRIM_COMMAND", "noSuchCommand")
    assert "keeps its freed memory" in capture_store_log(spark, caplog)
