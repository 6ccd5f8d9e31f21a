"""Files that arrive in a folder reach the history once, when they are complete."""

import os

import pytest
from tarifflow.operators.full_history import complete_history
from tarifflow.streaming import folder_history as fh


def test_looks_at_the_folder_do_not_grow_with_its_files(spark, tmp_path, monkeypatch):
    root, looks = tmp_path / "landing", []
    root.mkdir()
    for i in range(1200):
        (root / f"{i}.csv").touch()
    monkeypatch.setattr(fh, "load_complete_files", lambda *_: looks.append(1))
    fh.stream_folder_history(spark, str(root), None, None, str(tmp_path / "work"))
    assert len(looks) == 2  # one for the new files, one for those held back
