"""Word statistics: the single-space rule, counts against DuckDB, and the sketches."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyspace.functions.text import split_lines, split_words
from tallyspace.operators import words
from tallyspace.plans import jobs, reports
from tests.compare import differences, duckdb_views

TEXT_SCHEMA = "file_id bigint, path string, body string, written_at timestamp, arrived_at timestamp"


def _files(spark, bodies):
    rows = [(i, f"f{i}", b, None, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TEXT_SCHEMA)


@pytest.mark.parametrize(
    "line, expected",
    [
        ("a b", ["a", "b"]),
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a  ", ["a"]),
        ("", [""]),
        ("   ", []),
        ("a\tb", ["a\tb"]),
        ("x \t ", ["x", "\t"]),
    ],
)
def test_split_words(spark, line, expected):
    got = spark.createDataFrame([(line,)], "s string").select(split_words("s").alias("w")).first()["w"]
    assert got == expected


@pytest.mark.parametrize(
    "body, expected",
    [
        ("", []),
        ("a\n", ["a"]),
        ("a\nb", ["a", "b"]),
        ("a\r\nb\rc\n\n", ["a", "b", "c", ""]),
        ("\n", [""]),
    ],
)
def test_split_lines(spark, body, expected):
    got = spark.createDataFrame([(body,)], "s string").select(split_lines("s").alias("l")).first()["l"]
    assert got == expected


def test_copies_count_once_and_average_length(spark):
    # Made-up file bodies; file 1 is delivered twice.
    files = spark.createDataFrame(
        [(1, "p", "a a a bbbb\n", None, None), (1, "p", "a a a bbbb\n", None, None), (2, "q", "", None, None)],
        TEXT_SCHEMA,
    )
    counts = {r["word"]: r["cnt"] for r in words.word_count(files).collect()}
    assert counts == {"a": 3, "bbbb": 1}
    avg = words.average_word_length(files).first()
    assert (avg["avg_length"], avg["avg_length_exact"]) == (2, 2.5)
    profile = {r["file_id"]: r for r in words.file_word_profile(files).collect()}
    assert profile[2]["n_lines"] == 0 and profile[1]["n_tokens"] == 4


def test_empty_input(spark):
    empty = spark.createDataFrame([], TEXT_SCHEMA)
    assert words.distinct_word_count(empty).first()["n_words"] == 0
    r = reports.word_statistics_report(empty, k=2).first()
    assert (r["n_documents"], r["n_tokens"], r["avg_length"]) == (0, 0, None)


def test_report_rejects_bad_k(spark):
    with pytest.raises(ValueError):
        reports.word_statistics_report(_files(spark, ["a"]), k=0)


@pytest.mark.parametrize(
    "name, sql",
    [
        ("word_count", words.WORD_COUNT_SQL),
        ("word_count_salted", words.WORD_COUNT_SQL),
        ("word_count_partitioned", words.WORD_COUNT_SQL),
        ("tokenize", words.TOKENIZE_SQL),
        ("document_term_counts", words.DOCUMENT_TERM_COUNTS_SQL),
        ("top_k_words", words.TOP_K_WORDS_SQL),
        ("word_document_frequency", words.WORD_DOCUMENT_FREQUENCY_SQL),
        ("file_word_profile", words.FILE_WORD_PROFILE_SQL),
        ("average_word_length", words.AVERAGE_WORD_LENGTH_SQL),
        ("word_statistics_report", words.WORD_STATISTICS_REPORT_SQL),
        ("read_documents", words.READ_DOCUMENTS_SQL),
    ],
)
def test_against_duckdb(spark, odd, name, sql):
    con = duckdb.connect()
    duckdb_views(con, odd)
    got = getattr(jobs, name)(spark, odd).toPandas()
    assert differences(got, con.execute(sql).df()) is None


def test_sketches_hold_their_bounds(spark, sf001):
    files = jobs.text_files(spark, sf001)
    exact = words.word_count(files).toPandas()
    n_total = int(exact["cnt"].sum())
    estimate = words.approx_distinct_word_count(files).first()["n_words_estimate"]
    assert abs(estimate - len(exact)) <= 0.03 * len(exact)
    phi, eps = 0.001, 0.0001
    hitters = {r["word"]: r["cnt_estimate"] for r in words.approx_heavy_hitter_words(files, phi, eps).collect()}
    true = dict(zip(exact["word"], exact["cnt"]))
    for w, c in true.items():
        if c >= phi * n_total:
            assert w in hitters
    for w, est in hitters.items():
        assert true[w] >= (phi - eps) * n_total
        assert true[w] - eps * n_total <= est <= true[w]


def test_word_count_plan_stays_in_the_jvm(spark, sf001):
    plan = words.word_count(jobs.text_files(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<file_id:bigint,body:string>" in plan


def test_report_rejects_missing_input(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        jobs.word_statistics_report(spark, scratch + "/no-such-folder")


def test_parts_of_lines_grow_with_the_text(spark, monkeypatch):
    from tallyspace.sources import text

    monkeypatch.setattr(text, "PART_CHARS", 1000)
    body = "\n".join(f"word{i} again" for i in range(2000))
    files = spark.createDataFrame([(1, "a", body, None, None), (1, "a", body, None, None)], text.TEXT_FILES_SCHEMA)
    counts = words.document_term_counts(files)
    assert counts.rdd.getNumPartitions() >= len(body) // 1000
    assert counts.agg(F.count("*"), F.sum("cnt")).first() == (4000, 4000)


def test_document_frequency_counts_in_parts_that_grow_with_the_text(spark, monkeypatch):
    from tallyspace.sources import text

    seen = []
    count_terms = words.document_term_counts
    monkeypatch.setattr(text, "PART_CHARS", 1000)
    monkeypatch.setattr(words, "document_term_counts", lambda files: seen.append(count_terms(files)) or seen[-1])
    body = "\n".join(f"word{i % 100} again again" for i in range(2000))
    found = words.word_document_frequency(spark.createDataFrame([(1, "a", body, None, None)], text.TEXT_FILES_SCHEMA))
    assert {r["word"]: (r["n_docs"], r["cnt"]) for r in found.collect()} == {"again": (2000, 4000)} | {f"word{i}": (20, 20) for i in range(100)}
    assert seen[0].rdd.getNumPartitions() >= len(body) // 1000
