"""Reading script files from folder trees."""

from __future__ import annotations

from ledgerlens.sources.scripts import scan_scripts


def test_every_file_is_read_whole(spark, tmp_path):
    # File names and contents are made up for the test.
    files = {"a.sql": "SELECT 1;\r\n\n", "_init.sql": "﻿SELECT 2", "_x/a.sql": "é", ".hidden/b c+d%20.sql": "SELECT 3", "deep/er/est/_z.sql": "x" * 100_000, "empty.sql": "", "notes.txt": "no", "sql": "no"}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "bad.sql").write_bytes(b"caf\xe9")
    (tmp_path / "no files").mkdir()
    wanted = {name: text for name, text in files.items() if name.endswith(".sql") and text} | {"bad.sql": "caf�"}
    for root in (str(tmp_path), f"file:{tmp_path}/", f"file://{tmp_path}"):
        assert {r.script_id: r.text for r in scan_scripts(spark, root).collect()} == wanted
