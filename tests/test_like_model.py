"""The like model beats the plain share of likes on later views, and works without likes or views."""

import os
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from reelkit.operators import keyed_table as kt
from reelkit.operators import like_model as lm
from reelkit.plans import training
from reelkit.session import lasting_dir
from reelkit.sources.tables import read_table
from tests.conftest import data_root


def test_better_than_the_share_and_than_busy_posts(spark):
    folder = os.path.join(data_root(), "sf0.1")
    scores = training.predict_likes(spark, folder)
    assert scores.where("probability IS NULL OR NOT probability BETWEEN 0 AND 1").isEmpty()
    out = lasting_dir(spark, "predict_likes", folder)
    quality = kt.read_version(spark, f"{out}/quality").first()
    assert quality["liked"] >= 100 and quality["log_loss"] < quality["log_loss_of_share"]

    examples = kt.read_version(spark, f"{lasting_dir(spark, 'ranking_training_set', folder)}/examples")
    later = examples.where(F.col("occurred_at") >= F.lit(training.SCORE_FROM).cast("timestamp")).toPandas()
    ranks, liked = later["post_events"].rank(), later["liked"]
    by_posts = (ranks[liked].sum() - liked.sum() * (liked.sum() + 1) / 2) / (liked.sum() * (~liked).sum())
    assert quality["liked_scores_above"] >= by_posts

    saved = PipelineModel.load(f"{out}/model/version={kt.committed_versions(spark, f'{out}/model')[-1]}")
    again = lm.like_chances(saved, lm.with_rates(examples, F.lit(quality["log_start"])))
    off = again.join(scores, "activity_id").where(F.abs(F.col("chance") - F.col("probability")) > 1e-9)
    assert off.isEmpty()


def test_without_likes_and_without_views(spark, sf0001):
    for kept in ("action != 'like'", "false"):
        folder = tempfile.mkdtemp(prefix="likes-")
        read_table(spark, sf0001, "post_records").write.parquet(f"{folder}/post_records.parquet")
        read_table(spark, sf0001, "post_activity").where(kept).where("lower(trim(action)) != 'like'").write.parquet(
            f"{folder}/post_activity.parquet")
        chances = [r["probability"] for r in training.predict_likes(spark, folder).collect()]
        assert len(set(chances)) == (kept != "false") and all(0 <= c <= 1 for c in chances)
