"""Word statistics over text files.

All operators take the ``text_files`` DataFrame (file_id, path, body, ...) and work
on the lines of its distinct files (see :func:`tallyspace.sources.text.document_lines`).
Counting is a plain ``groupBy``: Spark combines counts inside each task before the
shuffle, so a dominant word costs one partial row per task, not one row per
occurrence.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspace.functions.joins import broadcast_if
from tallyspace.functions.shipping import ship_by_value
from tallyspace.functions.text import split_words
from tallyspace.session import materialize
from tallyspace.sources.text import document_lines, line_words, line_words_with_position

#: Largest number of frequent words that is broadcast to every task.
BROADCAST_WORDS = 100_000

# Lines and words of the distinct files, in DuckDB, as reference SQL for tests.
DUCKDB_WORDS_CTE = """
WITH f AS (SELECT DISTINCT file_id, body FROM text_files),
p AS (SELECT file_id, string_split_regex(body, '\\r\\n|\\r|\\n') AS parts FROM f),
l AS (SELECT file_id, CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS ls FROM p),
lines AS (SELECT file_id, UNNEST(ls) AS text, UNNEST(range(1, len(ls) + 1)) AS line_no FROM l),
wl AS (SELECT file_id, line_no,
              CASE WHEN length(text) > 0 AND rtrim(text, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(text, ' '), ' ') END AS ws FROM lines),
words AS (SELECT file_id, line_no, UNNEST(ws) AS word, UNNEST(range(1, len(ws) + 1)) AS pos FROM wl)
"""

WORD_COUNT_SQL = DUCKDB_WORDS_CTE + "SELECT word, count(*) AS cnt FROM words GROUP BY word"
READ_DOCUMENTS_SQL = DUCKDB_WORDS_CTE + "SELECT file_id, CAST(line_no AS INTEGER) AS line_no, text FROM lines"
TOKENIZE_SQL = DUCKDB_WORDS_CTE + "SELECT file_id, CAST(line_no AS INTEGER) AS line_no, CAST(pos AS INTEGER) AS pos, word FROM words"
DOCUMENT_TERM_COUNTS_SQL = (
    DUCKDB_WORDS_CTE
    + "SELECT file_id, CAST(line_no AS INTEGER) AS line_no, word, count(*) AS cnt FROM words GROUP BY ALL"
)
DISTINCT_WORD_COUNT_SQL = DUCKDB_WORDS_CTE + "SELECT count(DISTINCT word) AS n_words FROM words"
AVERAGE_WORD_LENGTH_SQL = (
    DUCKDB_WORDS_CTE
    + """SELECT CAST(sum(length(word)) // count(*) AS BIGINT) AS avg_length,
       sum(length(word)) / count(*) AS avg_length_exact FROM (SELECT DISTINCT word FROM words)"""
)
TOP_K_WORDS_SQL = (
    DUCKDB_WORDS_CTE
    + """SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM (SELECT word, count(*) AS cnt FROM words GROUP BY word) QUALIFY rank <= 20"""
)
WORD_DOCUMENT_FREQUENCY_SQL = (
    DUCKDB_WORDS_CTE
    + "SELECT word, count(DISTINCT (file_id, line_no)) AS n_docs, count(*) AS cnt FROM words GROUP BY word"
)
FILE_WORD_PROFILE_SQL = (
    DUCKDB_WORDS_CTE
    + """, files AS (SELECT DISTINCT file_id, path FROM text_files),
ls AS (SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE rtrim(text, ' ') = '') AS n_blank
       FROM lines GROUP BY file_id),
ws AS (SELECT file_id, count(*) AS n_tokens, count(DISTINCT word) AS n_distinct_words FROM words GROUP BY file_id)
SELECT files.file_id, files.path, coalesce(n_lines, 0) AS n_lines, coalesce(n_blank, 0) AS n_blank,
       coalesce(n_tokens, 0) AS n_tokens, coalesce(n_distinct_words, 0) AS n_distinct_words
FROM files LEFT JOIN ls USING (file_id) LEFT JOIN ws USING (file_id)"""
)
WORD_STATISTICS_REPORT_SQL = (
    DUCKDB_WORDS_CTE
    + """SELECT (SELECT count(*) FROM lines) AS n_documents, (SELECT count(*) FROM words) AS n_tokens,
       (SELECT count(DISTINCT word) FROM words) AS n_distinct_words,
       (SELECT CAST(sum(length(word)) // count(*) AS BIGINT) FROM (SELECT DISTINCT word FROM words)) AS avg_length,
       (SELECT sum(length(word)) / count(*) FROM (SELECT DISTINCT word FROM words)) AS avg_length_exact"""
)
DUCKDB_DAY_WORDS_CTE = (
    DUCKDB_WORDS_CTE
    + """, arrived AS (SELECT file_id, CAST(min(arrived_at) AS DATE) AS arrival_day FROM text_files GROUP BY file_id),
dw AS (SELECT arrival_day, word, count(*) AS cnt FROM words JOIN arrived USING (file_id) GROUP BY ALL)
"""
)
WORD_COUNT_BY_ARRIVAL_DAY_SQL = DUCKDB_DAY_WORDS_CTE + "SELECT arrival_day, word, cnt FROM dw"
VOCABULARY_DRIFT_SQL = (
    DUCKDB_DAY_WORDS_CTE
    + """, firsts AS (SELECT word, min(arrival_day) AS first_day FROM dw GROUP BY word),
by_day AS (SELECT arrival_day, sum(cnt) AS n_tokens, count(*) AS n_distinct_words,
                  count(*) FILTER (WHERE first_day = arrival_day) AS n_new_words,
                  coalesce(sum(cnt) FILTER (WHERE first_day = arrival_day), 0) AS new_tokens
           FROM dw JOIN firsts USING (word) GROUP BY arrival_day),
fs AS (SELECT arrival_day, count(*) AS n_files FROM arrived GROUP BY arrival_day)
SELECT arrival_day, n_files, CAST(coalesce(n_tokens, 0) AS BIGINT) AS n_tokens, coalesce(n_distinct_words, 0) AS n_distinct_words,
       coalesce(n_new_words, 0) AS n_new_words,
       CAST(coalesce(sum(n_new_words) OVER (ORDER BY arrival_day), 0) AS BIGINT) AS n_vocabulary,
       new_tokens / n_tokens AS new_token_share
FROM fs LEFT JOIN by_day USING (arrival_day)"""
)

FILE_KEYWORDS_SQL = (
    DUCKDB_WORDS_CTE
    + """, counts AS (SELECT file_id, word, count(*) AS cnt FROM words GROUP BY ALL),
spread AS (SELECT word, count(*) AS n_files FROM counts GROUP BY word),
weighed AS (SELECT *, cnt * ln((SELECT count(*) FROM f) / n_files) AS weight FROM counts JOIN spread USING (word)
            WHERE n_files < (SELECT count(*) FROM f))
SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY round(weight, 9) DESC, word) AS INTEGER) AS rank,
       word, cnt, n_files, weight FROM weighed QUALIFY rank <= 10"""
)
WORD_ASSOCIATIONS_SQL = (
    DUCKDB_WORDS_CTE
    + """, held AS (SELECT DISTINCT file_id, line_no, word FROM words),
docs AS (SELECT count(*) AS n FROM lines),
frequent AS (SELECT word, count(*) AS n_docs FROM held GROUP BY word HAVING 500 * count(*) >= (SELECT n FROM docs)),
kept AS (SELECT * FROM held JOIN frequent USING (word)),
pairs AS (SELECT a.word AS word_a, b.word AS word_b, count(*) AS n_docs, a.n_docs AS n_docs_a, b.n_docs AS n_docs_b
          FROM kept a JOIN kept b ON a.file_id = b.file_id AND a.line_no = b.line_no AND a.word < b.word GROUP BY ALL)
SELECT pairs.*, n_docs * n / (n_docs_a * n_docs_b) AS lift FROM pairs CROSS JOIN docs WHERE 500 * n_docs >= n"""
)


def _words(text_files: DataFrame) -> DataFrame:
    return line_words(document_lines(text_files))


def tokenize(text_files: DataFrame) -> DataFrame:
    """One row per word occurrence: file_id, line_no, pos (1-based), word."""
    return line_words_with_position(document_lines(text_files))


def document_term_counts(text_files: DataFrame) -> DataFrame:
    """Occurrences of each word in each line: file_id, line_no, word, cnt."""
    words = line_words(document_lines(text_files), "file_id", "line_no")
    return words.groupBy("file_id", "line_no", "word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(text_files: DataFrame) -> DataFrame:
    """Corpus frequency of every word: word, cnt."""
    return _words(text_files).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_salted(text_files: DataFrame, k: int = 4) -> DataFrame:
    """Word frequencies in two rounds: counts per (word, salt) for k salts, then per word.

    The salt is a hash of the occurrence's position, so one dominant word is split
    over k groups in the first round.  The result equals :func:`word_count`.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    words = tokenize(text_files)
    salt = F.pmod(F.xxhash64("file_id", "line_no", "pos"), F.lit(k)).cast("int")
    partial = words.groupBy("word", salt.alias("salt")).agg(F.count(F.lit(1)).alias("cnt"))
    return partial.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def word_count_partitioned(text_files: DataFrame, k: int = 4) -> DataFrame:
    """Word frequencies counted within each of k parts of the lines, then merged.

    A line's part is a hash of its identity.  The result equals :func:`word_count`.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    lines = document_lines(text_files)
    part = F.pmod(F.xxhash64("file_id", "line_no"), F.lit(k)).cast("int")
    words = line_words(lines.withColumn("part", part), "part")
    partial = words.groupBy("part", "word").agg(F.count(F.lit(1)).alias("cnt"))
    return partial.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def distinct_word_count(text_files: DataFrame) -> DataFrame:
    """Exact vocabulary size: n_words (0 for empty input)."""
    return _words(text_files).agg(F.count_distinct("word").alias("n_words"))


def _length_stats(distinct_words: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    total = F.sum(F.length("word").cast("bigint"))
    return distinct_words.agg(
        F.when(n > 0, F.floor(total / n)).cast("bigint").alias("avg_length"),
        F.when(n > 0, total / n).cast("double").alias("avg_length_exact"),
    )


def average_word_length(text_files: DataFrame) -> DataFrame:
    """Mean length in code points of the distinct words: avg_length (truncated), avg_length_exact.

    Both are null when there are no words.
    """
    return _length_stats(_words(text_files).distinct())


def top_k_words(text_files: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words: rank, word, cnt; ties by word in code-point order."""
    counts = word_count(text_files)
    top = counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col("cnt").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "cnt")


def word_document_frequency(text_files: DataFrame) -> DataFrame:
    """Per word: n_docs (lines containing it) and cnt (total occurrences)."""
    per_line = document_term_counts(text_files)
    return per_line.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("cnt").cast("bigint").alias("cnt")
    )


def file_word_profile(text_files: DataFrame) -> DataFrame:
    """Per distinct file: file_id, path, n_lines, n_blank, n_tokens, n_distinct_words."""
    files = text_files.select("file_id", "path").distinct()
    lines = document_lines(text_files)
    per_line = lines.select(
        "file_id",
        (F.length(F.rtrim("text")) == 0).alias("blank"),
        F.size(split_words("text")).alias("n_words"),
    )
    line_stats = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("blank"), 1)).alias("n_blank"),
        F.sum("n_words").cast("bigint").alias("n_tokens"),
    )
    word_stats = (
        line_words(lines, "file_id").groupBy("file_id").agg(F.count_distinct("word").alias("n_distinct_words"))
    )
    joined = files.join(line_stats, "file_id", "left").join(word_stats, "file_id", "left")
    return joined.select(
        "file_id",
        "path",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_lines", "n_blank", "n_tokens", "n_distinct_words")],
    )


def approx_distinct_word_count(text_files: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated vocabulary size from a mergeable HyperLogLog sketch: n_words_estimate.

    Each task keeps one sketch of 2**lg_config_k registers and only sketches are
    shuffled.  With the default the relative standard error is about 0.4%, and
    small vocabularies are counted exactly.  Sketches take hashes of the words, since
    they would pass over the empty word.
    """
    sketch = _words(text_files).agg(F.hll_sketch_agg(F.xxhash64("word"), lg_config_k).alias("s"))
    return sketch.select(F.hll_sketch_estimate("s").cast("bigint").alias("n_words_estimate"))


def approx_heavy_hitter_words(text_files: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Words with at least a phi share of all tokens, with estimated counts: word, cnt_estimate.

    One frequent-items sketch per task, merged by Spark, gives counts that are at most eps*N
    too high, N being all tokens.  The sketch's error is 3.5 / (its size) and the size
    is at least the number of tracked items.  So every word with count >= phi*N is reported and
    none below (phi - eps)*N.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError("need 0 < eps < phi <= 1")
    most = math.ceil(1 / (phi - eps))
    tracked = max(most, math.ceil(3.5 / eps))
    found = _words(text_files).agg(F.count("*").alias("n"), F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"))
    return (
        found.select("n", F.explode("top").alias("t"))
        .where(F.col("t.count") >= phi * F.col("n"))
        .select(F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("cnt_estimate"))
    )


def first_deliveries(text_files: DataFrame) -> DataFrame:
    """``text_files`` without later deliveries of the same file, with the UTC day of its first one as arrival_day."""
    day = F.to_date("arrived_at")
    first = text_files.groupBy("file_id").agg(F.min(day).alias("arrival_day"))
    return text_files.withColumn("arrival_day", day).join(first, ["file_id", "arrival_day"])


def word_count_by_arrival_day(text_files: DataFrame) -> DataFrame:
    """Occurrences of each word by the day on which its file first arrived: arrival_day, word, cnt."""
    words = line_words(document_lines(first_deliveries(text_files), "arrival_day"), "arrival_day")
    return words.groupBy("arrival_day", "word").agg(F.count(F.lit(1)).alias("cnt"))


def vocabulary_drift(text_files: DataFrame) -> DataFrame:
    """How far each day's files extend the vocabulary, one row per arrival day.

    arrival_day, n_files, n_tokens, n_distinct_words, n_new_words (that no earlier day has), n_vocabulary (up to and
    including the day) and new_token_share (share of the day's tokens that are such words, null without tokens).  A word's first
    day comes with its count on that day, so new words and their tokens take one pass over the daily counts.
    """
    counts = materialize(word_count_by_arrival_day(text_files), "daily-word-counts")
    by_day = counts.groupBy("arrival_day").agg(F.sum("cnt").alias("n_tokens"), F.count("*").alias("n_distinct_words"))
    firsts = counts.groupBy("word").agg(F.min(F.struct("arrival_day", "cnt")).alias("first"))
    new = firsts.groupBy("first.arrival_day").agg(F.count("*").alias("n_new_words"), F.sum("first.cnt").alias("new_tokens"))
    files = text_files.groupBy("file_id").agg(F.min(F.to_date("arrived_at")).alias("arrival_day"))
    days = files.groupBy("arrival_day").agg(F.count("*").alias("n_files"))
    days = days.join(by_day, "arrival_day", "left").join(new, "arrival_day", "left").fillna(0)
    upto = Window.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    share = F.when(F.col("n_tokens") > 0, F.col("new_tokens") / F.col("n_tokens"))
    vocabulary = F.sum("n_new_words").over(upto)
    return days.select("arrival_day", "n_files", "n_tokens", "n_distinct_words", "n_new_words", vocabulary.alias("n_vocabulary"), share.alias("new_token_share"))


def simplest_power(a: int, b: int) -> tuple[int, int, int]:
    """``a / b`` as ``(p / q) ** e`` with the largest whole ``e``: p, q, e."""
    common = math.gcd(a, b)
    a, b = a // common, b // common
    for e in range(max(a, b).bit_length(), 1, -1):
        p, q = round(a ** (1 / e)), round(b ** (1 / e))
        if p**e == a and q**e == b:
            return p, q, e
    return a, b, 1


def file_keywords(text_files: DataFrame, k: int = 10) -> DataFrame:
    """The k words that set each file apart most: file_id, rank, word, cnt, n_files, weight.

    A word weighs cnt * ln(files / files that have it); words that all files have are left out, and ties go to the word that sorts
    first.  Equal weights can come from different counts, as 2 * ln 2 and ln 4 do.  Logarithms are taken of the ratio's simplest root,
    so that these are equal after rounding, too.
    """
    counts = line_words(document_lines(text_files), "file_id").groupBy("file_id", "word").agg(F.count("*").alias("cnt"))
    counts = materialize(counts, "words-by-file")
    n = text_files.select("file_id").distinct().count()

    def root_log(n_files: pd.Series) -> pd.DataFrame:
        values, places = np.unique(n_files.to_numpy(), return_inverse=True)
        roots = [simplest_power(n, int(v)) for v in values]
        return pd.DataFrame({"times": [e for _, _, e in roots], "log": [math.log(p / q) for p, q, _ in roots]}).iloc[places]

    root = F.pandas_udf(root_log, "times long, log double")
    spread = counts.groupBy("word").agg(F.count("*").alias("n_files")).where(F.col("n_files") < n).withColumn("root", root("n_files"))
    weight = (F.col("cnt") * F.col("root.times")) * F.col("root.log")
    weighed = counts.join(spread, "word").select("file_id", "word", "cnt", "n_files", weight.alias("weight"))
    rank = F.row_number().over(Window.partitionBy("file_id").orderBy(F.desc("weight"), "word"))
    return weighed.withColumn("rank", rank).where(F.col("rank") <= k).select("file_id", "rank", "word", "cnt", "n_files", "weight")


def word_associations(text_files: DataFrame, one_in: int = 500) -> DataFrame:
    """Pairs of words that at least one line in ``one_in`` holds together, with how far they exceed chance.

    word_a, word_b (word_a sorts first), n_docs (lines with both), n_docs_a, n_docs_b and lift (n_docs * lines / (n_docs_a *
    n_docs_b)).  Both words of such a pair are that frequent themselves, so all others are dropped before pairs are
    made; frequent words are at most ``one_in`` times as many as the words of an average line.
    """
    lines = document_lines(text_files)
    n = lines.count()
    held = lines.select("file_id", "line_no", F.explode(F.array_distinct(split_words("text"))).alias("word"))
    frequent = materialize(held.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") * one_in >= n), "frequent-words")
    kept = held.join(broadcast_if(frequent, frequent.count() <= BROADCAST_WORDS), "word")
    by_line = kept.groupBy("file_id", "line_no").agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("words"))
    firsts = by_line.select("words", F.posexplode("words").alias("at", "a")).where(F.col("at") < F.size("words") - 1)
    pairs = firsts.select("a", F.explode(F.slice("words", F.col("at") + 2, F.size("words"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count("*").alias("n_docs")).where(F.col("n_docs") * one_in >= n)
    lift = F.col("n_docs").cast("double") * n / (F.col("a.n").cast("double") * F.col("b.n"))
    return counts.select(
        F.col("a.word").alias("word_a"), F.col("b.word").alias("word_b"), "n_docs", F.col("a.n").alias("n_docs_a"), F.col("b.n").alias("n_docs_b"), lift.alias("lift")
    )


ship_by_value(__name__)
