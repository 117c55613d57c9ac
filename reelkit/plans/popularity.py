"""Popularity jobs: category views, top-six lists, the cold-start pool and picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import popularity as pop
from reelkit.operators.activity import flag_known, known_handles
from reelkit.operators.ranking import nulls_as_zero, top_k
from reelkit.plans.common import posts_now, with_current
from reelkit.sources.tables import read_table

POOL_COLUMNS = ["title", "category_name", "video_link", "view_count", "average_rating", "comment_count",
                "upvote_count"]


def category_views(spark: SparkSession, folder: str) -> DataFrame:
    """Current posts and their total views per exact category name."""
    return pop.category_views(posts_now(spark, folder, ["category_name", "view_count"]))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The six categories with the most views."""
    return pop.top_categories(posts_now(spark, folder, ["category_name", "view_count"]))


def top_in_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The six most viewed current posts overall within the six top categories."""
    return pop.top_in_top_categories(posts_now(spark, folder, ["category_name", "view_count"]))


def top_rated(spark: SparkSession, folder: str) -> DataFrame:
    """The six current posts with the highest average rating."""
    return pop.top_rated(posts_now(spark, folder, ["average_rating"]))


def most_commented(spark: SparkSession, folder: str) -> DataFrame:
    """The six current posts with the most comments."""
    return pop.top_by_counter(posts_now(spark, folder, ["comment_count"]), "comment_count")


def most_viewed(spark: SparkSession, folder: str) -> DataFrame:
    """The six current posts with the most views."""
    return pop.top_by_counter(posts_now(spark, folder, ["view_count"]), "view_count")


def most_liked(spark: SparkSession, folder: str) -> DataFrame:
    """The six current posts with the most upvotes."""
    return pop.top_by_counter(posts_now(spark, folder, ["upvote_count"]), "upvote_count")


def most_viewed_post(spark: SparkSession, folder: str) -> DataFrame:
    """The single most viewed current post (a fallback seed)."""
    return pop.most_viewed_post(posts_now(spark, folder, ["view_count"]))


def cold_start_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates for users without history: four top-six lists, each post once."""
    return pop.cold_start_pool(posts_now(spark, folder, POOL_COLUMNS))


def recommend_cold_start(spark: SparkSession, folder: str) -> DataFrame:
    """Five reproducible popular picks per request from a user without history."""
    requests = read_table(spark, folder, "rec_requests")
    known = known_handles(read_table(spark, folder, "post_activity"))
    unknown = flag_known(requests, known).where(~F.col("is_known"))
    pool = pop.cold_start_pool(posts_now(spark, folder, POOL_COLUMNS))
    return pop.recommend_cold_start(unknown, pool)


def sample_posts(spark: SparkSession, folder: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A uniform, reproducible sample of exactly min(n, posts) distinct post ids."""
    return pop.sample_ids(read_table(spark, folder, "post_records").select("id"), n, seed)


def mood_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Popular posts from the categories mapped to each request's mood."""
    requests = read_table(spark, folder, "rec_requests")
    moods = read_table(spark, folder, "mood_categories")
    return pop.mood_picks(requests, moods, posts_now(spark, folder, ["category_name", "view_count"]))


def post_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Each current post's own engagement: comments + upvotes + views + shares."""
    cur = posts_now(spark, folder, ["comment_count", "upvote_count", "view_count", "share_count"])
    score = sum(nulls_as_zero(c) for c in ("comment_count", "upvote_count", "view_count", "share_count"))
    return cur.select("id", nulls_as_zero("view_count").alias("view_count"),
                      score.cast("bigint").alias("engagement_score"))


def author_leaderboard(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Authors ranked by the total views of their current posts."""
    cur = posts_now(spark, folder, ["username", "view_count", "upvote_count"])
    per_author = (cur.where(F.col("username").isNotNull())
                  .groupBy(F.col("username").alias("author"))
                  .agg(F.count(F.lit(1)).alias("posts"),
                       F.sum(nulls_as_zero("view_count")).cast("bigint").alias("views"),
                       F.sum(nulls_as_zero("upvote_count")).cast("bigint").alias("upvotes")))
    return top_k(per_author, k, [F.desc("views"), F.asc("author")]).select(
        "rank", "author", "posts", "views", "upvotes")


CATEGORY_VIEWS_SQL = with_current("""
SELECT category_name, count(*) AS posts, sum(coalesce(view_count, 0))::BIGINT AS views
FROM cur WHERE category_name IS NOT NULL GROUP BY category_name
""")

TOP_CATEGORIES_SQL = with_current("""
SELECT (row_number() OVER (ORDER BY views DESC, category_name))::INT AS rank, category_name, views
FROM (SELECT category_name, sum(coalesce(view_count, 0))::BIGINT AS views
      FROM cur WHERE category_name IS NOT NULL GROUP BY category_name)
QUALIFY rank <= 6
""")

TOP_IN_TOP_CATEGORIES_SQL = with_current("""
, tc AS (SELECT category_name FROM (SELECT category_name, sum(coalesce(view_count, 0)) AS v
         FROM cur WHERE category_name IS NOT NULL GROUP BY category_name)
         ORDER BY v DESC, category_name LIMIT 6)
SELECT (row_number() OVER (ORDER BY coalesce(view_count, 0) DESC, id))::INT AS rank, id,
       coalesce(view_count, 0)::BIGINT AS view_count, category_name
FROM cur WHERE category_name IN (SELECT category_name FROM tc)
QUALIFY rank <= 6
""")

TOP_RATED_SQL = with_current("""
SELECT (row_number() OVER (ORDER BY CASE WHEN average_rating IS NULL OR isnan(average_rating) THEN 1 ELSE 0 END,
        average_rating DESC, id))::INT AS rank, id, average_rating
FROM cur QUALIFY rank <= 6
""")


def _counter_sql(counter: str) -> str:
    return with_current(f"""
SELECT (row_number() OVER (ORDER BY coalesce({counter}, 0) DESC, id))::INT AS rank, id,
       coalesce({counter}, 0)::BIGINT AS {counter}
FROM cur QUALIFY rank <= 6
""")


MOST_COMMENTED_SQL = _counter_sql("comment_count")
MOST_VIEWED_SQL = _counter_sql("view_count")
MOST_LIKED_SQL = _counter_sql("upvote_count")

MOST_VIEWED_POST_SQL = with_current("""
SELECT id, coalesce(view_count, 0)::BIGINT AS view_count FROM cur
ORDER BY coalesce(view_count, 0) DESC, id LIMIT 1
""")

_POOL_BODY = """
, tc AS (SELECT category_name FROM (SELECT category_name, sum(coalesce(view_count, 0)) AS v
         FROM cur WHERE category_name IS NOT NULL GROUP BY category_name)
         ORDER BY v DESC, category_name LIMIT 6),
l1 AS (SELECT id, 0 AS pri, row_number() OVER (ORDER BY coalesce(view_count, 0) DESC, id) AS rk, 'category' AS source
       FROM cur WHERE category_name IN (SELECT category_name FROM tc) QUALIFY rk <= 6),
l2 AS (SELECT id, 1 AS pri, row_number() OVER (ORDER BY CASE WHEN average_rating IS NULL OR isnan(average_rating)
       THEN 1 ELSE 0 END, average_rating DESC, id) AS rk, 'rated' AS source FROM cur QUALIFY rk <= 6),
l3 AS (SELECT id, 2 AS pri, row_number() OVER (ORDER BY coalesce(comment_count, 0) DESC, id) AS rk,
       'commented' AS source FROM cur QUALIFY rk <= 6),
l4 AS (SELECT id, 3 AS pri, row_number() OVER (ORDER BY coalesce(view_count, 0) DESC, id) AS rk,
       'viewed' AS source FROM cur QUALIFY rk <= 6),
allv AS (SELECT * FROM l1 UNION ALL SELECT * FROM l2 UNION ALL SELECT * FROM l3 UNION ALL SELECT * FROM l4),
firsts AS (SELECT * FROM allv QUALIFY row_number() OVER (PARTITION BY id ORDER BY pri, rk) = 1),
pool AS (
SELECT (row_number() OVER (ORDER BY f.pri, f.rk))::INT AS position, f.id, f.source, c.title, c.category_name,
       c.video_link, coalesce(c.view_count, 0)::BIGINT AS view_count, c.average_rating,
       coalesce(c.comment_count, 0)::BIGINT AS comment_count
FROM firsts f JOIN cur c USING (id))
"""

COLD_START_POOL_SQL = with_current(_POOL_BODY + "SELECT * FROM pool")

RECOMMEND_COLD_START_SQL = with_current(_POOL_BODY + """
, known AS (SELECT DISTINCT lower(trim(username, ' \t')) AS h FROM post_activity
            WHERE username IS NOT NULL AND lower(trim(username, ' \t')) <> ''),
unknown AS (SELECT request_id FROM rec_requests r
            WHERE r.username IS NULL OR lower(trim(r.username, ' \t')) NOT IN (SELECT h FROM known))
SELECT u.request_id, (row_number() OVER (PARTITION BY u.request_id
        ORDER BY md5(u.request_id::VARCHAR || ':' || p.id::VARCHAR)))::INT AS rank,
       p.id, p.title, p.category_name, p.video_link, p.view_count, p.average_rating, p.comment_count
FROM unknown u CROSS JOIN pool p
QUALIFY rank <= 5
""")

MOOD_RECOMMENDATIONS_SQL = with_current("""
SELECT r.request_id, (row_number() OVER (PARTITION BY r.request_id
        ORDER BY m.weight * coalesce(c.view_count, 0) DESC, c.id))::INT AS rank,
       c.id, c.category_name, (m.weight * coalesce(c.view_count, 0))::DOUBLE AS score
FROM rec_requests r
JOIN mood_categories m ON lower(trim(r.mood, ' \t')) = m.mood
JOIN cur c ON c.category_name = m.category_name
QUALIFY rank <= 5
""")

POST_ENGAGEMENT_SQL = with_current("""
SELECT id, coalesce(view_count, 0)::BIGINT AS view_count,
       (coalesce(comment_count, 0) + coalesce(upvote_count, 0) + coalesce(view_count, 0)
        + coalesce(share_count, 0))::BIGINT AS engagement_score
FROM cur
""")

AUTHOR_LEADERBOARD_SQL = with_current("""
SELECT (row_number() OVER (ORDER BY views DESC, author))::INT AS rank, author, posts, views, upvotes
FROM (SELECT username AS author, count(*) AS posts, sum(coalesce(view_count, 0))::BIGINT AS views,
             sum(coalesce(upvote_count, 0))::BIGINT AS upvotes
      FROM cur WHERE username IS NOT NULL GROUP BY username)
QUALIFY rank <= 20
""")
