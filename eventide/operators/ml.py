"""Statistics and machine learning on numeric records.

Records come from headerless delimited text (``numeric_text_scan``); statistics
are single-pass aggregates; models use ``pyspark.ml`` (ALS, KMeans), trained on
the cluster and saved to shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.text import number

# Connection records: 42 comma-separated fields, text at these 0-based positions.
CONN_FIELDS = 42
CONN_TEXT_POSITIONS = (1, 2, 3, 41)


def numeric_positions(n_fields: int = CONN_FIELDS, ignore: tuple[int, ...] = CONN_TEXT_POSITIONS) -> list[int]:
    return [i for i in range(n_fields) if i not in ignore]


def numeric_text_scan(
    lines: DataFrame,
    n_fields: int = CONN_FIELDS,
    ignore: tuple[int, ...] = CONN_TEXT_POSITIONS,
    sep: str = ",",
) -> DataFrame:
    """Headerless delimited records to ``(line_id, features array<double>)``.

    Lines without exactly ``n_fields`` fields are skipped; the ignored positions
    are dropped; an empty or non-numeric field gives a null element.
    """
    parts = F.split(F.col("line"), "\\" + sep if sep in ".|*+?^$()[]{}\\" else sep, -1)
    keep = numeric_positions(n_fields, ignore)
    values = [number(F.get(parts, i)) for i in keep]
    complete = F.lit(True)
    for v in values:
        complete = complete & v.isNotNull()
    return lines.filter(F.size(parts) == n_fields).select(
        "line_id", F.array(*values).alias("features"), complete.alias("complete")
    )


def complete_rows(records: DataFrame) -> DataFrame:
    """Records whose features hold no null."""
    return records.filter(F.col("complete"))


def column_stats(records: DataFrame, positions: list[int] | None = None) -> DataFrame:
    """Per feature: count, mean, sample variance and number of non-zero values.

    Rows with a missing value are left out of every column.  One aggregate over
    all columns at once (a single pass with map-side partial aggregation) that
    selects complete rows by condition rather than by a filter, so the parsed
    array is built once per row; reshaped to one row per position.
    """
    positions = positions or numeric_positions()
    ok = F.col("complete")
    aggs = []
    for i, position in enumerate(positions):
        x = F.when(ok, F.col("features")[i])
        aggs.append(
            F.struct(
                F.lit(position).alias("position"),
                F.count_if(ok).alias("count"),
                F.avg(x).alias("mean"),
                F.var_samp(x).alias("variance"),
                F.count_if(ok & (x != 0)).alias("nonzeros"),
            )
        )
    return records.agg(F.array(*aggs).alias("s")).select(F.inline("s"))


def covariance_correlation(records: DataFrame, pairs: list[tuple[int, int]], positions: list[int] | None = None) -> DataFrame:
    """Sample covariance and Pearson correlation for pairs of columns named by line position.

    Correlation is null when either column is constant.
    """
    positions = positions or numeric_positions()
    index = {p: i for i, p in enumerate(positions)}
    ok = F.col("complete")
    aggs = []
    for x_pos, y_pos in pairs:
        x = F.when(ok, F.col("features")[index[x_pos]])
        y = F.when(ok, F.col("features")[index[y_pos]])
        cov = F.covar_samp(x, y)
        corr = F.try_divide(cov, F.stddev_samp(x) * F.stddev_samp(y))
        aggs.append(
            F.struct(
                F.lit(x_pos).alias("column_x"),
                F.lit(y_pos).alias("column_y"),
                cov.alias("covariance"),
                F.when(~F.isnan(corr), corr).alias("correlation"),
            )
        )
    return records.agg(F.array(*aggs).alias("s")).select(F.inline("s"))


def transpose_long(records: DataFrame, positions: list[int] | None = None) -> DataFrame:
    """The matrix in long form ``(position, line_id, value)``: the scalable transpose."""
    positions = positions or numeric_positions()
    pos_map = F.array(*[F.lit(p) for p in positions])
    return records.select("line_id", F.posexplode("features").alias("i", "value")).select(
        F.get(pos_map, F.col("i")).alias("position"), "line_id", "value"
    )


def transpose_matrix(records: DataFrame, positions: list[int] | None = None) -> DataFrame:
    """Each column as one row: ``(position, values)`` with values in ``line_id`` order.

    Every output row holds a whole column of the input, so this form suits
    matrices whose height fits in one task; ``transpose_long`` keeps tall
    matrices distributed.
    """
    long = transpose_long(records, positions)
    collected = long.groupBy("position").agg(F.array_sort(F.collect_list(F.struct("line_id", "value"))).alias("cells"))
    return collected.select("position", F.transform("cells", lambda c: c["value"]).alias("values"))


# ---------------------------------------------------------------------------
# Models


def train_als(ratings: DataFrame, rank: int = 10, iterations: int = 10, reg: float = 0.01, seed: int = 7) -> ALSModel:
    """Explicit-feedback matrix factorisation (alternating least squares).

    User and item factors are split into as many blocks as the cluster has
    cores, and the factor lineage is checkpointed every five iterations.
    """
    blocks = ratings.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        implicitPrefs=False,
        seed=seed,
        checkpointInterval=5,
        coldStartStrategy="nan",
    )
    return als.fit(ratings)


def als_model(ratings: DataFrame, model_dir: str, rank: int = 10, iterations: int = 10, reg: float = 0.01) -> DataFrame:
    """Train on rated rows, save the model, reload it and predict every training row."""
    training = ratings.filter(F.col("rating").isNotNull()).select("user_id", "item_id", "rating")
    train_als(training, rank, iterations, reg).write().save(model_dir)
    model = ALSModel.load(model_dir)
    return model.transform(training).select(
        "user_id", "item_id", "rating", F.col("prediction").cast("double").alias("prediction")
    )


def recommend_items(ratings: DataFrame, model: ALSModel, k: int = 10, block_items: int = 100_000) -> DataFrame:
    """For every user with a rating, the ``k`` items not rated by them that the model predicts highest.

    ``user_id, rank, item_id, score``; fewer rows only where fewer such items exist.
    Item factors are broadcast in blocks of about ``block_items``, and each task keeps
    its users' best, so the product of users and items is never written.
    """
    rated = ratings.filter(F.col("rating").isNotNull()).groupBy("user_id").agg(F.collect_set("item_id").alias("rated"))
    users = model.userFactors.withColumnRenamed("id", "user_id").join(rated, "user_id").select("user_id", "features", "rated")
    blocks = 1 + model.itemFactors.count() // block_items

    def best_of_block(block: int) -> DataFrame:
        rows = model.itemFactors.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").collect()
        items = np.array([r["id"] for r in rows], np.int64), np.array([r["features"] for r in rows], float).reshape(len(rows), -1)
        known = ratings.sparkSession.sparkContext.broadcast(items)

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, factors = known.value
            step, kept = max(1, 4_000_000 // max(1, len(ids))), min(k, len(ids))
            for whole in batches:
                for at in range(0, whole.num_rows if kept else 0, step):
                    batch = whole.slice(at, step)
                    scores = np.array(batch.column("features").to_pylist(), float) @ factors.T
                    lists = batch.column("rated")
                    owner, item = np.repeat(np.arange(len(scores)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
                    place = np.minimum(np.searchsorted(ids, item), len(ids) - 1)
                    here = ids[place] == item
                    scores[owner[here], place[here]] = -np.inf
                    top = np.argpartition(-scores, kept - 1, axis=1)[:, :kept]
                    user, column = np.nonzero(np.take_along_axis(scores, top, axis=1) > -np.inf)
                    found = top[user, column]
                    yield pa.record_batch({
                        "user_id": batch.column("user_id").take(pa.array(user)), "item_id": pa.array(ids[found], pa.int32()), "score": pa.array(scores[user, found]),
                    })

        return users.mapInArrow(best, "user_id int, item_id int, score double")

    found = reduce(DataFrame.unionAll, map(best_of_block, range(blocks)))
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "item_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("user_id", "rank", "item_id", "score")


def kmeans_clusters(records: DataFrame, k: int = 2, iterations: int = 10, seed: int = 11, starts: int = 8) -> tuple[DataFrame, DataFrame]:
    """Cluster complete records, keeping the cheapest of several random starts.

    Returns the assignments ``(line_id, cluster, center, distance)`` and a
    one-row cost report with both the sum of squared distances and the sum of
    (unsquared) distances.  The points are cached while the iterations scan
    them, and the assignments are checkpointed to shared storage before the
    cache is released, so the result does not depend on executor memory.
    """
    points = complete_rows(records).select("line_id", array_to_vector("features").alias("v")).persist()
    try:
        models = [
            KMeans(k=k, maxIter=iterations, initMode="random", seed=seed + i, featuresCol="v", predictionCol="cluster").fit(points)
            for i in range(starts)
        ]
        model = min(models, key=lambda m: m.summary.trainingCost)
        centers = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
        assigned = model.transform(points).select("line_id", F.col("cluster").cast("int").alias("cluster"), "v")
        with_x = assigned.withColumn("center", F.get(centers, F.col("cluster"))).withColumn("x", vector_to_array("v"))
        sq = F.aggregate(F.zip_with("x", "center", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, d: acc + d)
        out = with_x.select("line_id", "cluster", "center", F.sqrt(sq).alias("distance")).checkpoint(eager=True)
    finally:
        points.unpersist()
    costs = out.agg(
        F.sum(F.col("distance") * F.col("distance")).alias("sum_squared_distances"),
        F.sum("distance").alias("sum_distances"),
        F.count("*").alias("points"),
    )
    return out, costs
