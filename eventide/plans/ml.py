"""Statistics and models over network connection records and user ratings."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession

from eventide.operators import ml as M
from eventide.plans.common import table
from eventide.session import run_path

CORRELATION_PAIRS = [(4, 5), (4, 28), (4, 18)]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.numeric_text_scan(table(spark, data_dir, "conn_lines"))


def numeric_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection records as vectors of their 38 numeric fields."""
    return _records(spark, data_dir).select("line_id", "features")


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample variance and non-zero count of every numeric connection field."""
    return M.column_stats(_records(spark, data_dir))


def covariance_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance and correlation of chosen pairs of connection fields."""
    return M.covariance_correlation(_records(spark, data_dir), CORRELATION_PAIRS)


def transpose_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection records transposed: one row per field holding its values in record order."""
    return M.transpose_matrix(_records(spark, data_dir))


def transpose_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection records transposed cell by cell, so that no task holds a whole column."""
    return M.transpose_long(_records(spark, data_dir))


def als_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS (rank 10, 10 iterations), save it, reload it and predict the training rows."""
    model_dir = run_path(spark, "als_model", data_dir) + "/model"
    return M.als_model(table(spark, data_dir, "ratings"), model_dir)


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unrated items for every user, by the rating model as trained, saved and loaded again."""
    ratings = table(spark, data_dir, "ratings")
    model_dir = run_path(spark, "recommend_items", data_dir) + "/model"
    M.als_model(ratings, model_dir)
    return M.recommend_items(ratings, ALSModel.load(model_dir))


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two clusters from random starts; the cost report is saved beside the assignments."""
    assigned, costs = M.kmeans_clusters(_records(spark, data_dir))
    costs.write.parquet(run_path(spark, "kmeans_clusters", data_dir) + "/costs")
    return assigned


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for checking these jobs.

_POSITIONS = [p for p in range(42) if p not in (1, 2, 3, 41)]
_FEATURES = ", ".join(f"TRY_CAST(parts[{p + 1}] AS DOUBLE)" for p in _POSITIONS)
_RECORDS = f"""
WITH split_lines AS (SELECT line_id, string_split(line, ',') AS parts FROM conn_lines),
records AS (SELECT line_id, [{_FEATURES}] AS features FROM split_lines WHERE len(parts) = 42),
complete AS (SELECT * FROM records WHERE list_bool_and([x IS NOT NULL FOR x IN features]))
"""

CONNECTION_FEATURES_SQL = _RECORDS + "SELECT line_id, features FROM records"

CONNECTION_COLUMN_STATS_SQL = _RECORDS + f"""
, cells AS (SELECT unnest(features) AS x, unnest(range(38)) AS i FROM complete)
, positions AS (SELECT unnest({_POSITIONS}) AS position, unnest(range(38)) AS i)
SELECT CAST(p.position AS INTEGER) AS position, count(*) AS count, avg(x) AS mean, var_samp(x) AS variance,
       count(*) FILTER (WHERE x <> 0) AS nonzeros
FROM cells JOIN positions p USING (i) GROUP BY p.position
"""

CONNECTION_PAIR_MOMENTS_SQL = _RECORDS + """
, pairs(column_x, column_y, ix, iy) AS (VALUES (4, 5, 2, 3), (4, 28, 2, 26), (4, 18, 2, 16))
SELECT column_x, column_y, covar_samp(features[ix], features[iy]) AS covariance,
       CASE WHEN stddev_samp(features[ix]) * stddev_samp(features[iy]) = 0 THEN NULL
            ELSE corr(features[ix], features[iy]) END AS correlation
FROM complete, pairs GROUP BY column_x, column_y
"""

CONNECTION_COLUMNS_AS_ROWS_SQL = _RECORDS + f"""
, cells AS (SELECT line_id, unnest(features) AS x, unnest(range(38)) AS i FROM records)
, positions AS (SELECT unnest({_POSITIONS}) AS position, unnest(range(38)) AS i)
SELECT CAST(p.position AS INTEGER) AS position, list(x ORDER BY line_id) AS values
FROM cells JOIN positions p USING (i) GROUP BY p.position
"""

CONNECTION_CELLS_SQL = _RECORDS + f"""
, cells AS (SELECT line_id, unnest(features) AS value, unnest({_POSITIONS}) AS position FROM records)
SELECT CAST(position AS INTEGER) AS position, line_id, value FROM cells
"""
