"""How jobs store the large rows that they read again."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from encore.llm import collocations, decontamination


def rows_together(folder):
    """The most rows that a reader of the stored files has in memory at once."""
    files = [pq.ParquetFile(path).metadata for path in Path(folder).rglob("*.parquet")]
    return max(file.row_group(at).num_rows for file in files for at in range(file.num_row_groups))


@pytest.fixture
def docs(spark):
    rows = [(at, "en", f"word{at} and more words") for at in range(200)]
    return spark.createDataFrame(rows, "doc_id long, lang string, text string").coalesce(1)


def test_index_shards_are_read_one_at_a_time(docs, tmp_path, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 8)
    index = decontamination.build_index(docs, str(tmp_path / "index"))
    assert index.count() == 100
    assert rows_together(tmp_path / "index") == 1


def test_text_blocks_are_read_one_at_a_time(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 8)
    monkeypatch.setattr(collocations, "new_run_dir", lambda *_: str(tmp_path / "run"))
    assert collocations.collocations(docs, least=150).count() == 1
    assert spark.read.parquet(str(tmp_path / "run/blocks")).count() == 200
    assert rows_together(tmp_path / "run/blocks") == 1
