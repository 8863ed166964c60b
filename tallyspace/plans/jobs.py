"""Jobs over a folder of Parquet tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds one ``<name>.parquet`` per table: text_files, label_lines,
point_lines, point_vectors and reference_centers.  Each job reads only the
tables it needs, with fixed schemas, and applies one operator with its default
parameters.  Jobs that keep state write under the session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.operators import centers, classes, diameter, diversity, kcenter, kmeans, neighbors, profile, robust, words
from tallyspace.plans import coresets, reports, tables
from tallyspace.session import materialize, new_work_dir
from tallyspace.sources import points as point_sources
from tallyspace.sources import records as record_sources
from tallyspace.sources import text as text_sources


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_sources.read_text_files(spark, table_path(tables_dir, "text_files"))


def label_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_sources.read_label_lines(spark, table_path(tables_dir, "label_lines"))


def point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return point_sources.read_point_lines(spark, table_path(tables_dir, "point_lines"))


def point_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return point_sources.read_point_vectors(spark, table_path(tables_dir, "point_vectors"))


def reference_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return point_sources.read_reference_centers(spark, table_path(tables_dir, "reference_centers"))


# Word statistics -------------------------------------------------------------


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_sources.read_documents(text_files(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.tokenize(text_files(spark, tables_dir))


def document_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.document_term_counts(text_files(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_count(text_files(spark, tables_dir))


def word_count_salted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_count_salted(text_files(spark, tables_dir), k=4)


def word_count_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_count_partitioned(text_files(spark, tables_dir), k=4)


def distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.distinct_word_count(text_files(spark, tables_dir))


def average_word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.average_word_length(text_files(spark, tables_dir))


def top_k_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.top_k_words(text_files(spark, tables_dir), k=20)


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_document_frequency(text_files(spark, tables_dir))


def file_word_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.file_word_profile(text_files(spark, tables_dir))


def approx_distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.approx_distinct_word_count(text_files(spark, tables_dir))


def approx_heavy_hitter_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.approx_heavy_hitter_words(text_files(spark, tables_dir), phi=0.001, eps=0.0001)


def word_count_by_arrival_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_count_by_arrival_day(text_files(spark, tables_dir))


def vocabulary_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.vocabulary_drift(text_files(spark, tables_dir))


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.file_keywords(text_files(spark, tables_dir), k=10)


def word_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_associations(text_files(spark, tables_dir), one_in=500)


# Class frequencies -------------------------------------------------------------


def read_labeled_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_sources.read_labeled_records(label_lines(spark, tables_dir))


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected lines to a quarantine table of this run, and return it as stored."""
    return materialize(record_sources.quarantine_bad_records(label_lines(spark, tables_dir)), "quarantined-records")


def bucket_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classes.bucket_class_counts(label_lines(spark, tables_dir), k=4)


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classes.class_counts(label_lines(spark, tables_dir))


def sqrt_bucket_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classes.sqrt_bucket_class_counts(label_lines(spark, tables_dir))


def class_counts_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classes.class_counts_partitioned(label_lines(spark, tables_dir), k=4)


def max_partition_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classes.max_partition_size(label_lines(spark, tables_dir), k=4)


def max_partition_size_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classes.max_partition_size_random(label_lines(spark, tables_dir), k=4)


def most_frequent_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classes.most_frequent_class(label_lines(spark, tables_dir))


def class_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classes.class_counts_per_file(label_lines(spark, tables_dir))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classes.label_conflicts(label_lines(spark, tables_dir))


def class_share_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classes.class_share_drift(label_lines(spark, tables_dir))


def label_correction_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classes.label_correction_flows(label_lines(spark, tables_dir))


def record_label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history table of this run, and return it as stored."""
    return materialize(classes.label_history(label_lines(spark, tables_dir)), "label-history")


def bucket_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classes.bucket_load(label_lines(spark, tables_dir), ks=(2, 4, 8, 16))


def partition_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classes.partition_rows(label_lines(spark, tables_dir), k=4)


# Point sources -------------------------------------------------------------------


def read_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return point_sources.read_points(point_lines(spark, tables_dir))


def quarantine_bad_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected lines to a quarantine table of this run, and return it as stored."""
    return materialize(point_sources.quarantine_bad_points(point_lines(spark, tables_dir)), "quarantined-points")


# Point geometry ------------------------------------------------------------------
# Geometry operators work on (dataset, id, v); typed points use point_id as id.


def valid_point_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid typed points as (dataset, id, v)."""
    pts = point_sources.valid_points(point_vectors(spark, tables_dir))
    return pts.select("dataset", F.col("point_id").alias("id"), "v")


def checkpointed_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid typed points, validated once and written for jobs that make several passes.

    The table lives in the session's shared checkpoint folder, so later passes
    (and a lost executor) read validated points instead of re-validating.
    """
    return materialize(valid_point_vectors(spark, tables_dir), "valid-points")


def point_set_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.point_set_profile(point_vectors(spark, tables_dir))


def distinct_point_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distinct_point_count(valid_point_vectors(spark, tables_dir))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.row_count(
        text_files(spark, tables_dir), label_lines(spark, tables_dir), point_vectors(spark, tables_dir)
    )


def _typed_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return point_sources.valid_points(point_vectors(spark, tables_dir))


def pairwise_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centers.pairwise_distances(_typed_points(spark, tables_dir), reference_centers(spark, tables_dir))


def assign_to_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centers.assign_to_centers(_typed_points(spark, tables_dir), reference_centers(spark, tables_dir))


def farthest_from_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centers.farthest_from_centers(_typed_points(spark, tables_dir), reference_centers(spark, tables_dir))


def exact_diameter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diameter.exact_diameter(checkpointed_points(spark, tables_dir))


def farthest_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diameter.farthest_pairs(checkpointed_points(spark, tables_dir))


def average_pairwise_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diameter.average_pairwise_distance(checkpointed_points(spark, tables_dir))


def approx_average_pairwise_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diameter.approx_average_pairwise_distance(checkpointed_points(spark, tables_dir))


def sample_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    marked = diameter.sample_points(valid_point_vectors(spark, tables_dir), k=8, seed=1237784)
    return marked.select(F.col("id").alias("point_id"), "dataset", "in_sample")


def approx_diameter_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diameter.approx_diameter_sampled(checkpointed_points(spark, tables_dir), k=8, seed=1237784)


def k_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = kcenter.k_center(checkpointed_points(spark, tables_dir), k=8)
    return out.select("dataset", "rank", F.col("id").alias("point_id"), "radius")


def k_center_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = kcenter.k_center_restarts(checkpointed_points(spark, tables_dir), k=8, starts=8, seed=1237784)
    return out.withColumnRenamed("id", "point_id")


def one_in_a_thousand(n: int) -> int:
    """Points of a set that count as outliers, rounded up."""
    return -(-n // 1000)


def k_center_with_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = robust.k_center_with_outliers(checkpointed_points(spark, tables_dir), k=8, z=one_in_a_thousand)
    return out.withColumnRenamed("id", "point_id")


def k_means_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kmeans.k_means(checkpointed_points(spark, tables_dir), k=8, z=one_in_a_thousand)


def k_means_choose_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kmeans.choose_k(checkpointed_points(spark, tables_dir), ks=(4, 8, 12, 16), z=one_in_a_thousand)


def neighbor_distance_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = neighbors.isolated_points(checkpointed_points(spark, tables_dir), m=10, z=one_in_a_thousand)
    return out.withColumnRenamed("id", "point_id")


def k_center_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = kcenter.k_center_clustering(checkpointed_points(spark, tables_dir), k=8)
    return out.select(F.col("id").alias("point_id"), "dataset", "center_id", "distance")


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kcenter.cluster_sizes(checkpointed_points(spark, tables_dir), k=8)


def k_center_radius_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kcenter.k_center_radius_curve(checkpointed_points(spark, tables_dir), k=16)


def k_center_via_coreset(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = kcenter.k_center_via_coreset(checkpointed_points(spark, tables_dir), k=8, l=4)
    return out.select("dataset", "rank", F.col("id").alias("point_id"), "radius")


def approx_diameter_k_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kcenter.approx_diameter_k_center(checkpointed_points(spark, tables_dir), k=8)


def coreset(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = diversity.coreset(checkpointed_points(spark, tables_dir), k=8, l=4)
    return out.select("dataset", "bucket", "rank", F.col("id").alias("point_id"))


def greedy_diverse_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = diversity.greedy_diverse_subset(checkpointed_points(spark, tables_dir), k=8)
    return out.select("dataset", "rank", F.col("id").alias("point_id"))


def diversity_maximization(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = diversity.diversity_maximization(checkpointed_points(spark, tables_dir), k=8, l=4)
    return out.select("dataset", "rank", F.col("id").alias("point_id"))


def random_parts_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = diversity.random_parts_diversity(checkpointed_points(spark, tables_dir), k=8, l=4, seed=1237784)
    return out.withColumnRenamed("id", "point_id")


def diversity_remote_clique_bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diversity.diversity_bound(checkpointed_points(spark, tables_dir), k=8, l=4)


def diversity_quality_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diversity.diversity_quality_comparison(checkpointed_points(spark, tables_dir), k=8, l=4)


# Reports -----------------------------------------------------------------------


def word_statistics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.word_statistics_report(text_files(spark, tables_dir), k=4)


def class_frequency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the whole report under a folder of this run, and return its counts."""
    report = reports.class_frequency_report(label_lines(spark, tables_dir), k=4)
    return reports.store_class_frequency_report(report, new_work_dir(spark, "class-frequencies"))


def diameter_comparison_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.diameter_comparison_report(point_lines(spark, tables_dir), k=8, seed=1237784)


def diversity_maximization_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.diversity_maximization_report(point_lines(spark, tables_dir), k=8, l=4)


# Stored tables -------------------------------------------------------------------
# Each run writes under a fresh folder inside the session's checkpoint folder.


def load_labeled_records_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "records")
    return tables.load_labeled_records_table(
        label_lines(spark, tables_dir), os.path.join(root, "records"), os.path.join(root, "quarantine")
    )


def load_point_vectors_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "points")
    return tables.load_point_vectors_table(
        point_lines(spark, tables_dir), os.path.join(root, "points"), os.path.join(root, "quarantine")
    )


def upsert_record_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.upsert_record_labels(label_lines(spark, tables_dir), new_work_dir(spark, "record-labels"))


def incremental_word_count_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.incremental_word_count_merge(text_files(spark, tables_dir), new_work_dir(spark, "word-counts"))


def incremental_diversity_coreset(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = point_vectors(spark, tables_dir)
    out = coresets.incremental_diversity_coreset(points, new_work_dir(spark, "daily-coresets"), k=8)
    return out.withColumnRenamed("id", "point_id")
