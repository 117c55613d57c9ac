"""Ratings corrected for how harsh or generous each user is, with few ratings pulled towards the mean.

Every user gets an offset u and every post an offset p, those for which the sum of (rating - mean - u - p)^2 over all
ratings, plus ``damping`` times the sum of all squared offsets, is least. With the users' offsets written in terms
of the posts', a linear system over posts remains. Conjugate gradients solve it: a step joins the posts' current
direction with the rated pairs, sums it by user, and sums what comes back by post. Only four sums a step reach the
driver, and sums combine before each shuffle, so heavy raters and viral posts do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.session import work_dir

DAMPING = 5.0
PRECISION = 1e-9
MAX_STEPS = 200


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _by_post_through_users(pairs: DataFrame, values: DataFrame, damping: float) -> DataFrame:
    """Per post, the sum over its raters of n times the user's offset that answers ``value`` of all their posts."""
    by_user = pairs.join(values, "post_id").groupBy("user_handle").agg(
        (F.sum(F.col("n") * F.col("value")) / (F.sum("n") + F.lit(damping))).alias("_offset"))
    return pairs.join(by_user, "user_handle").groupBy("post_id").agg(F.sum(F.col("n") * F.col("_offset")).alias("_back"))


def fair_ratings(ratings: DataFrame, damping: float = DAMPING, precision: float = PRECISION) -> DataFrame:
    """Per post: ``ratings``, ``raw_mean`` and ``fair_rating``, from rows of user_handle, post_id and rating.

    Keys and ratings must not be null; every rating counts. Without ratings the result is empty.
    """
    spark = ratings.sparkSession
    run = work_dir(spark, "fair_ratings")
    pairs = _stored(ratings.groupBy("user_handle", "post_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total")),
                    f"{run}/pairs")
    posts = pairs.groupBy("post_id").agg(F.sum("n").alias("ratings"), F.sum("total").alias("total"))
    whole = posts.agg(F.sum("total") / F.sum("ratings")).first()[0]
    mean = F.lit(whole).cast("double")

    # Right side: what is left of each post's ratings once the users' own offsets are taken out.
    above = F.col("total") - F.col("n") * mean
    lone = pairs.groupBy("user_handle").agg((F.sum(above) / (F.sum("n") + F.lit(damping))).alias("_offset"))
    taken = pairs.join(lone, "user_handle").groupBy("post_id").agg(
        F.sum(above - F.col("n") * F.col("_offset")).alias("left"))
    scale = F.col("ratings") + F.lit(damping)
    state = _stored(posts.join(taken, "post_id").select(
        "post_id", "ratings", "total", F.lit(0.0).alias("offset"), "left", (F.col("left") / scale).alias("value")), f"{run}/step=0")
    size = _total(state, F.col("left") * F.col("left") / scale)
    start = size
    for step in range(1, MAX_STEPS + 1):
        if size <= start * precision ** 2:
            break
        back = _by_post_through_users(pairs, state.select("post_id", "value"), damping)
        turned = _stored(state.join(back, "post_id").withColumn("turned", scale * F.col("value") - F.col("_back")).drop("_back"),
                         f"{run}/turned={step}")
        length = size / _total(turned, F.col("value") * F.col("turned"))
        moved = turned.withColumn("offset", F.col("offset") + F.lit(length) * F.col("value")).withColumn(
            "left", F.col("left") - F.lit(length) * F.col("turned"))
        rest = _total(moved, F.col("left") * F.col("left") / scale)
        state = moved.withColumn("value", F.col("left") / scale + F.lit(rest / size) * F.col("value")).drop("turned")
        size = rest
        # The files of this step are the next one's input, so lost executors cost one step at most.
        state = _stored(state, f"{run}/step={step}")
    return state.select("post_id", F.col("ratings").cast("long").alias("ratings"),
                        (F.col("total") / F.col("ratings")).alias("raw_mean"), (mean + F.col("offset")).alias("fair_rating"))


def _total(rows: DataFrame, value: Column) -> float:
    return rows.agg(F.sum(value)).first()[0] or 0.0
