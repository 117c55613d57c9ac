"""Examples for models that rank posts, and what a model of likes makes of them."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import keyed_table as kt
from reelkit.operators import like_model as lm
from reelkit.operators.current import post_states
from reelkit.operators.fair_ratings import fair_ratings
from reelkit.operators.history import count_earlier, happens_within, latest_state
from reelkit.plans.common import FIRST_RECORD_ORDER, events, with_events
from reelkit.session import lasting_dir
from reelkit.sources.tables import read_table

LIKED_WITHIN_DAYS = 7
SCORE_FROM = "2026-06-01T00:00:00Z"


def view_examples(log: DataFrame, records: DataFrame) -> DataFrame:
    """Every view with what was known at that moment, and whether a like of the same user and post followed.

    ``log`` holds clean events, of which those without a handle are left out; ``records`` are landed post records.
    """
    log = log.where(F.col("user_handle").isNotNull()).select(
        "activity_id", F.col("user_handle").alias("username"), "post_id", "action", "occurred_at")
    counted = count_earlier(count_earlier(log, ["username"], "occurred_at", "user_events").where("post_id IS NOT NULL"),
                            ["post_id"], "occurred_at", "post_events")
    views = happens_within(counted.where("action = 'view'").drop("action"), log.where("action = 'like'"),
                           ["username", "post_id"], "occurred_at", LIKED_WITHIN_DAYS, "liked")
    known = ["view_count", "average_rating", "category_name"]
    states = post_states(records, known).select(
        F.col("id").alias("post_id"), F.col("fetched_at").alias("occurred_at"), F.struct(*known).alias("state"))
    views = latest_state(views, states, "post_id", "occurred_at", "state").select(
        "*", *[F.col(f"state.{c}").alias(c) for c in known]).drop("state")
    return count_earlier(views, ["username", "category_name"], "occurred_at", "category_views").select(
        "activity_id", "username", "post_id", "occurred_at", *known, "user_events", "post_events", "category_views", "liked")


def ranking_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Training examples for a ranking model, written as the current snapshot and read back."""
    out = lasting_dir(spark, "ranking_training_set", folder)
    # Stored once, as counts, likes and views are each taken from the same events.
    log = kt.replace(f"{out}/events", events(spark, folder, ["username", "post_id", "action", "occurred_at"]))
    return kt.replace(f"{out}/examples", view_examples(log, read_table(spark, folder, "post_records")))


def predict_likes(spark: SparkSession, folder: str, score_from: str = SCORE_FROM) -> DataFrame:
    """The chance of a like for every view from a point in time on, learned from views settled by then.

    The model is saved, and so is a table with the start of the log, which scoring new views needs, and the quality
    on the scored views: log loss beside that of the training views' share of likes, and how often a liked view
    scores above another one. Without both liked and other training views, every view gets their share of likes.
    """
    out = lasting_dir(spark, "predict_likes", folder)
    views = ranking_training_set(spark, folder)
    cut = F.lit(score_from).cast("timestamp")
    log_start = F.timestamp_micros(F.lit(views.agg(F.min(F.unix_micros("occurred_at"))).first()[0] or 0))
    views = lm.with_rates(views, log_start)
    training = views.where(F.col("occurred_at") < cut - F.expr(f"INTERVAL {LIKED_WITHIN_DAYS} DAYS"))
    later = views.where(F.col("occurred_at") >= cut)
    total, liked = training.agg(F.count("*"), F.count_if("liked")).first()
    share = F.lit((liked + 0.5) / (total + 1))
    if 0 < liked < total:
        model = lm.fit_like_model(training)
        version = kt.new_version(spark, f"{out}/model")
        model.write().save(version)
        kt.commit(spark, version)
        later = lm.like_chances(model, later)
    else:
        later = later.withColumn("chance", share)
    scored = kt.replace(f"{out}/scores", later.select("activity_id", "liked", "chance"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="chance", labelCol="label", numBins=0)
    above = None if scored.isEmpty() else evaluator.evaluate(scored.select("chance", F.col("liked").cast("double").alias("label")))
    kt.replace(f"{out}/quality", scored.agg(
        F.count("*").alias("views"), F.count_if("liked").alias("liked"), lm.log_loss(F.col("chance"), F.col("liked")).alias("log_loss"),
        lm.log_loss(share, F.col("liked")).alias("log_loss_of_share"), F.lit(above).cast("double").alias("liked_scores_above"),
        log_start.alias("log_start")))
    return scored.select("activity_id", F.col("chance").alias("probability"))


def fair_post_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each rated post's mean rating, and the rating it gets once harsh and generous users are corrected for."""
    rated = events(spark, folder, ["username", "post_id", "action", "rating"]).where(
        (F.col("action") == "rating") & F.col("user_handle").isNotNull() & (F.abs("rating") < float("inf")))
    return fair_ratings(rated.select("user_handle", "post_id", "rating"))


RANKING_TRAINING_SET_SQL = with_events(f""", log AS (SELECT activity_id, user_handle AS username, post_id, action, occurred_at,
                 rank() OVER (PARTITION BY user_handle ORDER BY occurred_at) - 1 AS user_events,
                 rank() OVER (PARTITION BY post_id ORDER BY occurred_at) - 1 AS post_events
          FROM ev WHERE user_handle IS NOT NULL),
known AS (SELECT id, fetched_at, view_count, average_rating, p.category.name AS category_name FROM post_records p
          QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY {FIRST_RECORD_ORDER}) = 1),
seen AS (SELECT log.*, known.view_count, known.average_rating, known.category_name
         FROM log ASOF LEFT JOIN known ON log.post_id = known.id AND log.occurred_at >= known.fetched_at
         WHERE action = 'view')
SELECT activity_id, username, post_id, occurred_at, view_count, average_rating, category_name, user_events, post_events,
       CASE WHEN category_name IS NULL THEN 0
            ELSE rank() OVER (PARTITION BY username, category_name ORDER BY occurred_at) - 1 END AS category_views,
       EXISTS (SELECT 1 FROM log l WHERE l.action = 'like' AND l.username = seen.username AND l.post_id = seen.post_id
               AND l.occurred_at BETWEEN seen.occurred_at AND seen.occurred_at + INTERVAL 7 DAY) AS liked
FROM seen
""")
