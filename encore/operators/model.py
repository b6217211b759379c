"""The collaborative-filtering model: explicit-feedback ALS from MLlib.

Play counts are used as explicit ratings.  The recommender's settings are rank
10, 5 iterations and regularisation 0.1, with a fixed seed; an unseen user or
song scores NaN.  Fitting and scoring are MLlib's distributed,
block-partitioned implementations.

Models are kept in a versioned :class:`ModelStore`: each fit is saved to a new
version folder and published only once the save has completed, so readers never
see a half-written model and no earlier version is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from encore.operators.unheard import best_lists

# The recommender's model settings.
ALS_SETTINGS = {"rank": 10, "maxIter": 5, "regParam": 0.1}
ALS_SEED = 42


def fit_als(training: DataFrame, user_col: str = "newuserid", item_col: str = "newsongid",
            rating_col: str = "listen_count", seed: int = ALS_SEED,
            blocks: int | None = None, **settings) -> ALSModel:
    """Fit explicit-feedback ALS on ``(user, item, rating)`` rows.

    ``blocks`` sets the user and item block counts, MLlib's unit of parallelism
    in every iteration; by default it follows the cluster's default parallelism,
    so each core solves one block.
    """
    params = {**ALS_SETTINGS, **settings}
    als = ALS(userCol=user_col, itemCol=item_col, ratingCol=rating_col,
              implicitPrefs=False, nonnegative=False, coldStartStrategy="nan",
              seed=seed, **params)
    blocks = blocks or training.sparkSession.sparkContext.defaultParallelism
    # A checkpoint after every iteration lets Spark remove the shuffle files of the one before.
    als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks).setCheckpointInterval(1)
    return als.fit(training.select(user_col, item_col, rating_col))


def factor_table(model: ALSModel) -> DataFrame:
    """``kind`` ('user' or 'song'), ``id`` and ``features`` of every factor vector."""
    users = model.userFactors.select(F.lit("user").alias("kind"), "id", "features")
    songs = model.itemFactors.select(F.lit("song").alias("kind"), "id", "features")
    return users.unionByName(songs)


def score(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``prediction`` (float): the factor dot product, NaN if a side is unseen."""
    return model.transform(pairs)


def fill_missing_predictions(scored: DataFrame, column: str = "prediction",
                             value: float = 0.0) -> DataFrame:
    """Replace a null or NaN score by ``value`` in ``column`` only; ids are never touched."""
    filled = F.coalesce(F.nanvl(F.col(column), F.lit(value)), F.lit(value))
    return scored.withColumn(column, filled.cast(scored.schema[column].dataType))


def _recommend(takers: DataFrame, items: DataFrame, taker: str, item: str, k: int) -> DataFrame:
    lists = best_lists(takers, items, k)
    return lists.select(F.col("user").alias(taker), F.transform("best", lambda x: F.struct(
        x["song"].alias(item), x["score"].cast("float").alias("rating"))).alias("recommendations"))


def recommend_for_users(model: ALSModel, k: int = 20) -> DataFrame:
    """Per trained user, its ``k`` best songs as ``array<struct<newsongid, rating>>``.

    The lists are exact, yet most scores need not be computed: see
    :mod:`encore.operators.unheard`.
    """
    return _recommend(model.userFactors, model.itemFactors, model.getUserCol(), model.getItemCol(), k)


def recommend_for_songs(model: ALSModel, k: int = 10) -> DataFrame:
    """Per trained song, its ``k`` best users as ``array<struct<newuserid, rating>>``."""
    return _recommend(model.itemFactors, model.userFactors, model.getItemCol(), model.getUserCol(), k)


def flatten_recommendations(recs: DataFrame, key: str = "newuserid",
                            item: str = "newsongid", score_name: str = "predictions") -> DataFrame:
    """One row per list element: ``key``, ``item`` and the element's rating."""
    return (recs.select(key, F.inline("recommendations"))
            .select(key, item, F.col("rating").alias(score_name)))


def rmse(scored: DataFrame, label: str = "listen_count", prediction: str = "prediction",
         missing_as_zero: bool = True, rows_name: str = "test_rows") -> DataFrame:
    """One row: root mean squared error and the number of rows it covers.

    With ``missing_as_zero`` a NaN or null prediction counts as 0 (the held-out
    error the recommender reports); otherwise such rows are left out.  No rows gives a null rmse.
    """
    p = F.col(prediction).cast("double")
    if missing_as_zero:
        rows = scored
        p = F.coalesce(F.nanvl(p, F.lit(0.0)), F.lit(0.0))
    else:
        rows = scored.where(F.col(prediction).isNotNull() & ~F.isnan(prediction))
    return rows.agg(F.sqrt(F.avg(F.pow(p - F.col(label), 2))).alias("rmse"),
                    F.count(F.lit(1)).alias(rows_name))


class ModelStore:
    """Versioned models under one folder.

    ``<root>/versions/<version>`` holds each saved model; ``<root>/published``
    is a small table with one row per version whose save completed.  The latest
    published version is the current model.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def publish(self, model: ALSModel, note: str = "") -> str:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/versions/{version}"
        model.write().save(path)
        marker = self.spark.createDataFrame(
            [(version, path, note)],
            T.StructType([T.StructField("version", T.StringType()),
                          T.StructField("path", T.StringType()),
                          T.StructField("note", T.StringType())]))
        marker.coalesce(1).write.mode("append").parquet(f"{self.root}/published")
        return path

    def latest_path(self) -> str | None:
        try:
            published = self.spark.read.parquet(f"{self.root}/published")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        row = published.orderBy(F.desc("version")).select("path").first()
        return row[0] if row else None

    def load_latest(self) -> ALSModel:
        path = self.latest_path()
        if path is None:
            raise FileNotFoundError(f"no published model under {self.root}")
        return ALSModel.load(path)
