"""Keywords, word pairs and label histories against DuckDB and on small made-up rows; choosing the number of clusters by brute force."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pytest

from tallyspace.operators import classes, words
from tallyspace.plans import jobs
from tests.compare import differences, duckdb_views
from tests import bruteforce as bf

TEXT_SCHEMA = "file_id bigint, path string, body string, written_at timestamp, arrived_at timestamp"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.file_keywords, words.FILE_KEYWORDS_SQL),
        (jobs.word_associations, words.WORD_ASSOCIATIONS_SQL),
        (jobs.record_label_history, classes.LABEL_HISTORY_SQL),
    ],
)
def test_against_duckdb(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    con = duckdb.connect()
    duckdb_views(con, tables)
    assert differences(job(spark, tables).toPandas(), con.execute(sql).df()) is None


def test_equal_weights_go_to_the_first_word(spark):
    # Eight made-up files: "b" stands twice in a file and in 4 files, "a" once and in 2, so both weigh ln 4.
    bodies = ["b b a", "a b", "b", "b", "", "", "", ""]
    files = spark.createDataFrame([(i, "", body + "\n", None, None) for i, body in enumerate(bodies)], TEXT_SCHEMA)
    top = words.file_keywords(files, k=2).where("file_id = 0").orderBy("rank").collect()
    assert [r["word"] for r in top] == ["a", "b"] and top[0]["weight"] == top[1]["weight"]
    assert words.simplest_power(8 * 27, 1) == (6, 1, 3) and words.simplest_power(12, 8) == (3, 2, 1)
    assert words.file_keywords(files.limit(0)).count() == 0


def test_history_over_days_and_repeated_times(spark):
    rng = np.random.default_rng(2)
    start = dt.datetime(2024, 1, 1)
    told = {}  # (id, hour) -> label of the largest line_id
    lines = []
    for line_id, (i, hour, label) in enumerate(zip(rng.integers(0, 4, 400), rng.integers(0, 200, 400), rng.choice(["x", "y", "z"], 400))):
        lines.append((line_id, "f", 1, f"{i} {label}", start + dt.timedelta(hours=int(hour)), start))
        told[i, hour] = label
    expected = set()
    for i in range(4):
        steps = [(hour, told[i, hour]) for hour in sorted(h for j, h in told if j == i)]
        begins = [step for at, step in enumerate(steps) if at == 0 or steps[at - 1][1] != step[1]]
        for (hour, label), after in zip(begins, [*begins[1:], None]):
            expected.add((i, str(label), start + dt.timedelta(hours=int(hour)), after and start + dt.timedelta(hours=int(after[0]))))
    schema = "line_id bigint, source_file string, line_no int, line string, written_at timestamp, arrived_at timestamp"
    got = classes.label_history(spark.createDataFrame(lines, schema)).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def silhouette(x: np.ndarray, own: np.ndarray) -> float:
    d2, total = bf.sq_matrix(x), 0.0
    for i in range(len(x)):
        others = {c: np.flatnonzero((own == c) & (np.arange(len(x)) != i)) for c in set(own)}
        away = [d2[i, rows].mean() for c, rows in others.items() if c != own[i]]
        if len(others[own[i]]) and away:
            a, b = d2[i, others[own[i]]].mean(), min(away)
            total += (b - a) / max(a, b) if max(a, b) else 0.0
    return total / len(x)
