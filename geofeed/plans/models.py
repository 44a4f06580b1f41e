"""Model jobs: sentiment labels and classifier, profile-country inference, point hotspots."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geofeed.functions.geo import in_box
from geofeed.operators import models as M
from geofeed.operators.posts import distinct_posts, posts
from geofeed.session import cut_lineage, read_records, read_table, run_dir

POINT = "coordinates.coordinates"


def sentiment_label_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training label per rated post, null where raters tie."""
    return M.label_consensus(read_table(spark, data_dir, "rated_posts"))


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every post negative, neutral or positive from a model trained on rated posts.

    Posts whose id bucket is below 2,000 of 10,000 are held out of training
    so the model can be judged on them. The model and the predictions are
    written below the shared folder; the predictions are read back.
    """
    base = run_dir(spark, "sentiment_classifier")
    posts = distinct_posts(read_records(spark, data_dir), "text").select("id", "text")
    labels = M.label_consensus(read_table(spark, data_dir, "rated_posts")).where(F.col("label").isNotNull())
    labelled = posts.join(labels.select(F.col("post_id").alias("id"), "label"), "id")
    model = M.train_sentiment(labelled.where(~M.held_out("id")))
    model.write().overwrite().save(os.path.join(base, "model"))
    stored = PipelineModel.load(os.path.join(base, "model"))
    out = os.path.join(base, "predictions")
    M.predict_sentiment(stored, posts).write.parquet(out)
    return spark.read.parquet(out)


def undetermined_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every post with a text, learned from the texts of posts whose language the feed names.

    Returns ``id, declared, language``; ``declared`` is the feed's own label,
    null or 'und' where it found none. Posts whose id bucket is below 2,000 of
    10,000 are held out of training. The model is stored and read back.
    """
    path = os.path.join(run_dir(spark, "undetermined_languages"), "model")
    rows = posts(read_records(spark, data_dir), "lang", "text").where(F.col("text").rlike(r"(?U)\S"))
    rows = cut_lineage(rows.select("id", "lang", "text").dropDuplicates(["id"]))
    M.train_language(rows.where((F.col("lang") != "und") & ~M.held_out("id"))).write().save(path)
    found = M.predict_language(PipelineModel.load(path), rows)
    return found.select("id", F.col("lang").alias("declared"), "language")


def sample_posts_for_rating(spark: SparkSession, data_dir: str, per_language: int = 100) -> DataFrame:
    """The next posts for the raters: ``per_language`` unrated ones from each language, the same in every run.

    Posts are drawn in the order of a hash of their id, so each task passes on
    no more than that many of a language, and a larger draw only adds posts.
    """
    rows = posts(read_records(spark, data_dir), "lang", "text").where(F.col("text").rlike(r"(?U)\S"))
    rated = read_table(spark, data_dir, "rated_posts").select(F.col("post_id").alias("id"))
    rows = rows.select("id", "lang", "text").dropDuplicates(["id"]).join(rated, "id", "left_anti")
    turn = F.row_number().over(W.partitionBy("lang").orderBy(F.md5(F.col("id").cast("string").cast("binary"))))
    return rows.withColumn("draw", turn).where(F.col("draw") <= per_language)


def profile_country_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guess the country code of posts without a place from the author's profile location.

    Learned from posts that have both: the most frequent code per location
    text, then per location word, then overall. The model tables are stored.
    """
    base = run_dir(spark, "profile_country_inference")
    rows = distinct_posts(read_records(spark, data_dir), "user.location", "place.country_code")
    rows = rows.select(
        "id",
        F.lower(F.regexp_replace("user.location", r"^(?U)\s+|(?U)\s+$", "")).alias("loc"),
        F.upper(F.col("place.country_code")).alias("code"),
        F.col("place.country_code").isNull().alias("unplaced"),
    )
    pairs = rows.where((F.col("loc") != "") & F.col("code").isNotNull())
    names = ("by_location", "by_word", "overall")
    for name, table in zip(names, M.country_lookup(pairs)):
        table.write.parquet(os.path.join(base, "model", name))
    model = tuple(spark.read.parquet(os.path.join(base, "model", n)) for n in names)
    targets = rows.where(F.col("unplaced") & (F.col("loc") != "")).select("id", "loc")
    return M.predict_country(model, targets)


def point_hotspot_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Population hotspots: k-means centres of the points inside the watched box, with post counts."""
    base = run_dir(spark, "point_hotspot_clusters")
    rows = distinct_posts(read_records(spark, data_dir), POINT).where(in_box(POINT))
    points = rows.select("id", F.get(POINT, 0).cast("double").alias("lon"), F.get(POINT, 1).cast("double").alias("lat"))
    assigned, model = M.hotspots(points, k=k)
    model.write().overwrite().save(os.path.join(base, "model"))
    return assigned.groupBy("cluster").agg(
        F.avg("lon").alias("center_lon"), F.avg("lat").alias("center_lat"), F.count("*").alias("posts")
    )


# DuckDB statement of the label consensus, used to check the Spark job.
SENTIMENT_LABEL_CONSENSUS_SQL = """
WITH norm AS (SELECT post_id, lower(trim(sentiment)) AS label FROM rated_posts),
counts AS (SELECT post_id, label, count(*) AS n FROM norm WHERE label IS NOT NULL GROUP BY post_id, label),
top AS (SELECT post_id, max(n) AS top_n, sum(n) AS ratings FROM counts GROUP BY post_id),
winners AS (
  SELECT c.post_id, min(c.label) AS label, count(*) AS k
  FROM counts c JOIN top t ON c.post_id = t.post_id AND c.n = t.top_n GROUP BY c.post_id)
SELECT p.post_id,
  CASE WHEN w.k = 1 THEN w.label END AS label,
  coalesce(t.ratings, 0)::BIGINT AS ratings,
  (CASE WHEN w.k = 1 THEN t.top_n ELSE 0 END)::BIGINT AS agree
FROM (SELECT DISTINCT post_id FROM rated_posts) p
LEFT JOIN top t USING (post_id) LEFT JOIN winners w USING (post_id)
"""
