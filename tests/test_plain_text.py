"""Loading folders of plain text files.  The files are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from tallyspace.plans import tables

FILES = {
    "documents": {"1": "a\r\nb\rc\n\nd", "2": "", "a b%20+=c/3.txt": "\n", "blank": "\r\n \r\n x", "é": "last\r"},
    "records": {"day/one.txt": "1 x\n1 x\n-2 y z\r\nthree x\n4\n", "empty.txt": ""},
    "points": {"flat/p.csv": "1,2\n1,2\n3, 4\n5\n", "flat/q.csv": "1,2,3\nn/a,1\n", "line/p.csv": "7\n"},
}


@pytest.fixture
def folders(scratch) -> dict:
    for kind, files in FILES.items():
        for name, text in files.items():
            path = os.path.join(scratch, kind, name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", encoding="utf-8", newline="") as f:
                f.write(text)
    return {kind: os.path.join(scratch, kind) for kind in FILES}


def test_every_file_is_counted_and_tables_are_typed(spark, folders, scratch):
    root = os.path.join(scratch, "tables")
    for _ in range(2):  # a second load leaves the same tables
        got = {tuple(r) for r in tables.load_plain_text_folders(spark, folders, root).collect()}
        assert got == {
            ("documents", "1", 5, 5), ("documents", "2", 0, 0), ("documents", "a b%20+=c/3.txt", 1, 1), ("documents", "blank", 3, 3), ("documents", "é", 1, 1),
            ("records", "day/one.txt", 5, 3), ("records", "empty.txt", 0, 0),
            ("points", "flat/p.csv", 4, 3), ("points", "flat/q.csv", 2, 0), ("points", "line/p.csv", 1, 1),
        }
    read = {name: spark.read.parquet(os.path.join(root, name)) for name in ("documents", "records", "points", "quarantine")}
    assert sorted(r["text"] for r in read["documents"].where("file = '1'").collect()) == ["", "a", "b", "c", "d"]
    assert sorted((r["id"], r["label"]) for r in read["records"].collect()) == [(-2, "y"), (1, "x"), (1, "x")]
    assert sorted((r["dataset"], r["v"]) for r in read["points"].collect()) == [("flat", [1, 2]), ("flat", [1, 2]), ("flat", [3, 4]), ("line", [7])]
    bad = {(r["kind"], r["line"], r["reason"]) for r in read["quarantine"].collect()}
    assert bad == {
        ("records", "three x", "bad_id"), ("records", "4", "too_few_tokens"),
        ("points", "5", "wrong_dimension"), ("points", "1,2,3", "wrong_dimension"), ("points", "n/a,1", "not_a_number"),
    }


def test_a_missing_folder_raises_before_anything_is_written(spark, folders, scratch):
    root = os.path.join(scratch, "tables")
    with pytest.raises(AnalysisException):
        tables.load_plain_text_folders(spark, {**folders, "points": os.path.join(scratch, "nowhere")}, root)
    assert not os.path.exists(root)
