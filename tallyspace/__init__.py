"""tallyspace: word statistics, class frequencies and point-set geometry on Spark.

Every operator is a function from DataFrames to a DataFrame, written with the
DataFrame API so that Catalyst can prune columns, push filters into the scan and
combine aggregates before each shuffle.  Quadratic geometry (diameters, pairwise
means, greedy diversity) is split into bounded tiles that Spark spreads over
tasks; sequential selections (farthest-first traversal) run as a short loop of
distributed scans whose per-round state is a handful of points per point set.
"""

__version__ = "0.1.0"
