"""Test where intermediate results are stored and how byte-size settings are parsed."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from skyledger.session import materialize, scratch_root, get_conf_bytes


def make_session_without_shared_storage(master: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(scratch_root(make_session_without_shared_storage("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(make_session_without_shared_storage("yarn"))


@pytest.mark.parametrize(
    ("text", "size"), [("-1", -1), ("512b", 512), ("10MB", 10 * 2**20)]
)
def test_get_conf_bytes_parses_spark_size_strings(text, size):
    assert get_conf_bytes(SimpleNamespace(conf={"limit": text}), "limit") == size
