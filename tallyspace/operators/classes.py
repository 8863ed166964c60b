"""Class frequencies over labelled records.

All operators take the ``label_lines`` DataFrame and count its valid distinct
lines (see :mod:`tallyspace.sources.records`).  A record id seen on several
valid lines counts on each.  Counts are plain aggregations, combined inside each
task before the shuffle, so one dominant class adds one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspace.sources.records import parse_record_lines, valid_records

# Valid distinct labelled-record lines, in DuckDB, as reference SQL for tests.
DUCKDB_RECORDS_CTE = r"""
WITH d AS (SELECT DISTINCT line_id, source_file, line_no, line, written_at FROM label_lines),
c AS (SELECT *, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS l FROM d),
t AS (SELECT *, CASE WHEN length(l) > 0 AND rtrim(l, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(l, ' '), ' ') END AS tok FROM c),
p AS (SELECT *, CASE WHEN regexp_full_match(tok[1], '[+-]?[0-9]+') THEN TRY_CAST(tok[1] AS BIGINT) END AS pid FROM t),
records AS (SELECT line_id, source_file, line_no, line, written_at, pid AS id, tok[2] AS label FROM p
            WHERE len(tok) >= 2 AND pid IS NOT NULL AND tok[2] <> '')
"""

CLASS_COUNTS_SQL = DUCKDB_RECORDS_CTE + "SELECT label, count(*) AS cnt FROM records GROUP BY label ORDER BY label"
CLASS_FREQUENCY_REPORT_SQL = (
    DUCKDB_RECORDS_CTE
    + """, per_label AS (SELECT label, count(*) AS cnt FROM records GROUP BY label)
SELECT label, cnt, label = (SELECT label FROM per_label ORDER BY cnt DESC, label LIMIT 1) AS is_most_frequent
FROM per_label"""
)
HOURLY_CLASS_COUNTS_SQL = (
    DUCKDB_RECORDS_CTE
    + "SELECT date_trunc('hour', written_at) AS hour_start, label, count(*) AS cnt FROM records GROUP BY ALL"
)
BUCKET_CLASS_COUNTS_SQL = (
    DUCKDB_RECORDS_CTE
    + "SELECT CAST(((id % 4) + 4) % 4 AS INTEGER) AS bucket, label, count(*) AS cnt FROM records GROUP BY ALL"
)
SQRT_BUCKET_CLASS_COUNTS_SQL = (
    DUCKDB_RECORDS_CTE
    + """SELECT CAST(trunc(CAST(id AS DOUBLE) % sqrt((SELECT count(*) FROM records))) AS INTEGER) AS bucket,
       label, count(*) AS cnt FROM records GROUP BY ALL"""
)
MAX_PARTITION_SIZE_SQL = (
    DUCKDB_RECORDS_CTE
    + """SELECT coalesce(max(n), 0) AS max_partition_size
FROM (SELECT ((id % 4) + 4) % 4 AS b, count(*) AS n FROM records GROUP BY b)"""
)
MOST_FREQUENT_CLASS_SQL = (
    DUCKDB_RECORDS_CTE
    + "SELECT label, count(*) AS cnt FROM records GROUP BY label ORDER BY cnt DESC, label LIMIT 1"
)
CLASS_COUNTS_PER_FILE_SQL = (
    DUCKDB_RECORDS_CTE + "SELECT source_file, label, count(*) AS cnt FROM records GROUP BY ALL"
)
LABEL_CONFLICTS_SQL = (
    DUCKDB_RECORDS_CTE
    + """SELECT id, count(*) AS n_lines, list_sort(list_distinct(list(label))) AS labels
FROM records GROUP BY id HAVING count(DISTINCT label) >= 2"""
)
BUCKET_LOAD_SQL = (
    DUCKDB_RECORDS_CTE
    + """, grid AS (SELECT k, b AS bucket FROM (VALUES (2), (4), (8), (16)) v(k), range(0, 16) r(b) WHERE b < k)
SELECT CAST(g.k AS INTEGER) AS k, CAST(g.bucket AS INTEGER) AS bucket, count(r.id) AS n_rows
FROM grid g LEFT JOIN records r ON ((r.id % g.k) + g.k) % g.k = g.bucket GROUP BY g.k, g.bucket"""
)
PARTITION_ROWS_SQL = (
    DUCKDB_RECORDS_CTE
    + "SELECT line_id, id, label, CAST(((id % 4) + 4) % 4 AS INTEGER) AS bucket FROM records"
)
READ_LABELED_RECORDS_SQL = DUCKDB_RECORDS_CTE + "SELECT line_id, id, label FROM records"
QUARANTINE_BAD_RECORDS_SQL = (
    DUCKDB_RECORDS_CTE
    + """SELECT line_id, source_file, line_no, line,
       CASE WHEN len(tok) < 2 THEN 'too_few_tokens' WHEN pid IS NULL THEN 'bad_id' ELSE 'empty_label' END AS reason
FROM p WHERE NOT (len(tok) >= 2 AND pid IS NOT NULL AND tok[2] <> '')"""
)
LOAD_LABELED_RECORDS_TABLE_SQL = (
    DUCKDB_RECORDS_CTE
    + """SELECT id, arg_max(label, (written_at, line_id)) AS label, max((written_at, line_id))[2] AS line_id,
       max(written_at) AS written_at FROM records GROUP BY id"""
)
CLASS_SHARE_DRIFT_SQL = (
    DUCKDB_RECORDS_CTE
    + """, arrivals AS (SELECT line_id, CAST(min(arrived_at) AS DATE) AS arrival_day FROM label_lines GROUP BY line_id),
counts AS (SELECT arrival_day, label, count(*) AS cnt FROM records JOIN arrivals USING (line_id) GROUP BY ALL),
labels AS (SELECT label, sum(cnt) AS total FROM counts GROUP BY label),
days AS (SELECT arrival_day, sum(cnt) AS of_day FROM counts GROUP BY arrival_day),
shares AS (SELECT arrival_day, label, coalesce(cnt, 0) AS cnt, coalesce(cnt, 0) / of_day AS day_share,
                  total / (SELECT count(*) FROM records) AS overall_share
           FROM days CROSS JOIN labels LEFT JOIN counts USING (arrival_day, label))
SELECT *, day_share / overall_share AS share_ratio FROM shares"""
)
LABEL_CORRECTION_FLOWS_SQL = (
    DUCKDB_RECORDS_CTE
    + """, steps AS (SELECT id, label, lag(label) OVER (PARTITION BY id ORDER BY written_at NULLS FIRST, line_id) AS before
                 FROM records)
SELECT before AS from_label, label AS to_label, count(*) AS n_changes, count(DISTINCT id) AS n_ids
FROM steps WHERE before <> label GROUP BY ALL"""
)

LABEL_HISTORY_SQL = (
    DUCKDB_RECORDS_CTE
    + """, told AS (SELECT id, written_at, arg_max(label, line_id) AS label FROM records GROUP BY id, written_at),
steps AS (SELECT *, lag(label) OVER (PARTITION BY id ORDER BY written_at) AS before FROM told)
SELECT id, label, written_at AS valid_from, lead(written_at) OVER (PARTITION BY id ORDER BY written_at) AS valid_to
FROM steps WHERE before IS DISTINCT FROM label"""
)


def _count(name: str = "cnt"):
    return F.count(F.lit(1)).alias(name)


def bucket_of(id_col: str, k: int):
    """Bucket id mod k, taken non-negative (-7 mod 4 is 1)."""
    return F.pmod(F.col(id_col), F.lit(k)).cast("int")


def _check_k(k: int) -> None:
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"the number of parts must be a positive integer, got {k!r}")


def bucket_class_counts(label_lines: DataFrame, k: int = 4) -> DataFrame:
    """Round one of class counting: bucket (id mod k), label, cnt."""
    _check_k(k)
    records = valid_records(label_lines)
    return records.groupBy(bucket_of("id", k).alias("bucket"), "label").agg(_count())


def class_counts(label_lines: DataFrame) -> DataFrame:
    """Records per class: label, cnt, in ascending code-point order of label."""
    counts = valid_records(label_lines).groupBy("label").agg(_count())
    return counts.orderBy("label")


def sqrt_bucket_class_counts(label_lines: DataFrame) -> DataFrame:
    """Class counts in about sqrt(N) buckets: bucket, label, cnt.

    The bucket is the integer part of the floating-point remainder of id divided
    by sqrt(N), N being the number of valid lines; it has the sign of id.
    """
    records = valid_records(label_lines)
    root = F.sqrt(records.agg(F.count(F.lit(1))).scalar())
    bucket = (F.col("id").cast("double") % root).cast("int")
    return records.groupBy(bucket.alias("bucket"), "label").agg(_count())


def class_counts_partitioned(label_lines: DataFrame, k: int = 4) -> DataFrame:
    """Class counts combined within each of k parts, then merged: label, cnt.

    A line's part is a hash of its line_id; the result does not depend on k.
    """
    _check_k(k)
    records = valid_records(label_lines)
    part = F.pmod(F.xxhash64("line_id"), F.lit(k)).cast("int")
    partial = records.groupBy(part.alias("part"), "label").agg(_count())
    return partial.groupBy("label").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def max_partition_size(label_lines: DataFrame, k: int = 4) -> DataFrame:
    """Largest number of valid lines in one part when records go to part id mod k."""
    _check_k(k)
    sizes = valid_records(label_lines).groupBy(bucket_of("id", k).alias("bucket")).agg(_count("n"))
    return sizes.agg(F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("max_partition_size"))


def max_partition_size_random(label_lines: DataFrame, k: int = 4, seed: int = 1237784) -> DataFrame:
    """Largest number of valid lines in one of k parts when lines are spread at random.

    The spread is a seeded hash of line_id, so the figure is reproducible and does
    not change with input layout or task retries.
    """
    _check_k(k)
    part = F.pmod(F.xxhash64(F.lit(seed), F.col("line_id")), F.lit(k))
    sizes = valid_records(label_lines).groupBy(part.alias("part")).agg(_count("n"))
    return sizes.agg(F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("max_partition_size"))


def most_frequent_class(label_lines: DataFrame) -> DataFrame:
    """The class with the most records: label, cnt; ties to the smaller label; no row if empty."""
    counts = valid_records(label_lines).groupBy("label").agg(_count())
    return counts.orderBy(F.col("cnt").desc(), F.col("label").asc()).limit(1)


def class_counts_per_file(label_lines: DataFrame) -> DataFrame:
    """Records per class within each batch file: source_file, label, cnt."""
    records = valid_records(label_lines, "source_file")
    return records.groupBy("source_file", "label").agg(_count())


def label_conflicts(label_lines: DataFrame) -> DataFrame:
    """Record ids whose valid lines carry two or more labels: id, n_lines, labels (sorted)."""
    per_id = valid_records(label_lines).groupBy("id").agg(
        _count("n_lines"), F.sort_array(F.collect_set("label")).alias("labels")
    )
    return per_id.where(F.size("labels") >= 2)


def bucket_load(label_lines: DataFrame, ks: Sequence[int] = (2, 4, 8, 16)) -> DataFrame:
    """Rows per part for several part counts: k, bucket, n_rows, empty parts included.

    Every record counts once per k, within each task first, so all k share one scan and a shuffle of few rows.
    """
    ks = sorted(set(ks))
    if not ks:
        raise ValueError("ks must not be empty")
    for k in ks:
        _check_k(k)
    per_k = valid_records(label_lines).select(F.explode(F.array(*map(F.lit, ks))).alias("k"), "id")
    counted = per_k.groupBy("k", F.pmod(F.col("id"), F.col("k")).cast("int").alias("bucket")).agg(_count("n"))
    grid = label_lines.sparkSession.createDataFrame([(k, b) for k in ks for b in range(k)], "k int, bucket int")
    counted = grid.join(counted, ["k", "bucket"], "left")
    return counted.select(
        F.col("k").cast("int"), F.col("bucket").cast("int"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_rows")
    )


def partition_rows(label_lines: DataFrame, k: int = 4, cache: bool = False) -> DataFrame:
    """Valid records spread so that physical partition b holds exactly bucket b = id mod k.

    Columns: line_id, id, label, bucket.  With ``cache`` the result is persisted
    for later jobs (the caller unpersists it).
    """
    _check_k(k)
    records = valid_records(label_lines).withColumn("bucket", bucket_of("id", k))
    spread = records.repartitionById(k, "bucket")
    return spread.persist() if cache else spread


def class_share_drift(label_lines: DataFrame) -> DataFrame:
    """Each class's share of every arrival day against its share overall, classes that a day lacks included.

    Columns: arrival_day, label, cnt, day_share, overall_share, share_ratio.  A line belongs to the day of
    its first delivery; lines without an arrival time have no day and don't count.
    """
    lines = label_lines.groupBy("line_id", "line").agg(F.min("arrived_at").alias("arrived_at"))
    records = parse_record_lines(lines.where(F.col("arrived_at").isNotNull()), "arrived_at").where(F.col("id").isNotNull())
    counts = records.groupBy(F.to_date("arrived_at").alias("arrival_day"), "label").agg(_count())
    # From here on there is one row per day and label; a label carries its counts by day.
    by_day = F.map_from_entries(F.collect_list(F.struct("arrival_day", "cnt"))).alias("by_day")
    labels = counts.groupBy("label").agg(F.sum("cnt").alias("total"), by_day)
    days = counts.groupBy("arrival_day").agg(F.sum("cnt").alias("of_day"))
    days = days.agg(F.collect_list(F.struct("arrival_day", "of_day"))).scalar()
    filled = labels.select("label", "total", "by_day", F.inline(days))
    cnt = F.coalesce(F.try_element_at("by_day", F.col("arrival_day")), F.lit(0))
    overall = F.col("total") / counts.agg(F.sum("cnt")).scalar()
    shares = filled.select("arrival_day", "label", cnt.alias("cnt"), (cnt / F.col("of_day")).alias("day_share"), overall.alias("overall_share"))
    return shares.select("*", (F.col("day_share") / F.col("overall_share")).alias("share_ratio"))


def label_correction_flows(label_lines: DataFrame) -> DataFrame:
    """Label changes between successive lines of a record: from_label, to_label, n_changes, n_ids.

    Lines follow each other by ``written_at`` (unknown times first), then ``line_id``.  They are compared
    within each day first, and then only each day's first and last lines with those of other days, so that a
    record with very many lines is not sorted in one task.
    """
    when = ["written_at", "line_id"]
    records = valid_records(label_lines, "written_at").withColumn("day", F.to_date("written_at"))
    in_day = Window.partitionBy("id", "day").orderBy(*when)
    steps = records.select("id", *when, "label", F.lag("label").over(in_day).alias("before"), F.lead("label").over(in_day).alias("after"))
    edges = steps.where(F.col("before").isNull() | F.col("after").isNull())
    earlier = F.lag("label").over(Window.partitionBy("id").orderBy(*when)).alias("earlier")
    across = edges.select("id", "label", "before", earlier).where(F.col("before").isNull()).select("id", "label", F.col("earlier").alias("before"))
    changes = steps.select("id", "label", "before").union(across).where(F.col("before") != F.col("label"))
    per_id = changes.groupBy(F.col("before").alias("from_label"), F.col("label").alias("to_label"), "id").agg(_count("n"))
    return per_id.groupBy("from_label", "to_label").agg(F.sum("n").alias("n_changes"), _count("n_ids"))


def label_history(label_lines: DataFrame) -> DataFrame:
    """Periods in which a record kept its label: id, label, valid_from, valid_to (null for the current one).

    Of a record's lines with the same ``written_at`` only the one with the largest ``line_id`` counts.  Lines, and then the starts of
    periods, follow each other within each day first.  Across days only one row for each record and day is compared, so that a
    record with very many lines is not sorted in one task.
    """
    told = valid_records(label_lines, "written_at").groupBy("id", "written_at").agg(F.max_by("label", "line_id").alias("label"))
    in_day, by_day = Window.partitionBy("id", "day").orderBy("written_at"), Window.partitionBy("id").orderBy("day")
    told = told.withColumn("day", F.to_date("written_at"))
    changes = told.withColumn("before", F.lag("label").over(in_day)).where(F.col("before") != F.col("label")).select("id", "day", "label", "written_at")
    days = told.groupBy("id", "day").agg(
        F.min_by("label", "written_at").alias("label"), F.min("written_at").alias("written_at"), F.max_by("label", "written_at").alias("last")
    )
    firsts = days.withColumn("before", F.lag("last").over(by_day)).where(~F.col("before").eqNullSafe(F.col("label")))
    starts = changes.unionByName(firsts.select(*changes.columns))
    closed = starts.withColumn("valid_to", F.lead("written_at").over(in_day)).where(F.col("valid_to").isNotNull())
    ends = starts.groupBy("id", "day").agg(
        F.max_by("label", "written_at").alias("label"), F.max("written_at").alias("written_at"), F.min("written_at").alias("first")
    )
    ends = ends.withColumn("valid_to", F.lead("first").over(by_day))
    periods = closed.unionByName(ends.select(*closed.columns))
    return periods.select("id", "label", F.col("written_at").alias("valid_from"), "valid_to")
