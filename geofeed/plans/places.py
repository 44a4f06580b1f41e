"""Jobs that find out where posts come from when they do not say so."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geofeed.functions.geo import has_point
from geofeed.functions.payload import is_post
from geofeed.functions.time import parse_event_time, utc_day, utc_hour
from geofeed.operators.phrases import phrases_in_texts
from geofeed.operators.places import corners_to_rectangle, rectangles_at_points
from geofeed.operators.posts import posts, with_parsed
from geofeed.session import cut_lineage, read_records

WEEK_HOURS = 168

# The parts of a post that tell its place, with points in double precision.
_NUMBERS = T.ArrayType(T.DoubleType())
LOCATED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("coordinates", T.StructType([T.StructField("coordinates", _NUMBERS)])),
    T.StructField("place", T.StructType([
        T.StructField("url", T.StringType()), T.StructField("country_code", T.StringType()),
        T.StructField("bounding_box", T.StructType([T.StructField("coordinates", T.ArrayType(T.ArrayType(_NUMBERS)))])),
    ])),
])

# The parts of a post that may name a place.
NAMED = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("place", T.StructType([T.StructField("url", T.StringType()), T.StructField("name", T.StringType())])),
])


def place_posts_by_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post with a point but no place, at every place whose rectangle holds the point.

    The places are those that other posts are tagged with. A post within a city and
    its country has a row for both; one outside all of them has none.
    """
    rows = with_parsed(read_records(spark, data_dir).select("value"), LOCATED).where(is_post("value", "post")).select("post.*")
    rows = cut_lineage(rows.select("id", F.col("coordinates.coordinates").alias("point"), "place"))
    tagged = rows.where("place.url is not null and place.country_code is not null and place.bounding_box.coordinates is not null")
    places = tagged.select(
        F.col("place.url").alias("place_url"), F.upper("place.country_code").alias("country_code"),
        corners_to_rectangle("place.bounding_box.coordinates").alias("rectangle"),
    ).distinct().select("place_url", "country_code", "rectangle.*")
    points = rows.where(F.col("place").isNull() & has_point("point")).select(
        "id", F.get("point", F.lit(0)).alias("longitude"), F.get("point", F.lit(1)).alias("latitude")
    ).distinct()
    return rectangles_at_points(points, places).select("id", "place_url", "country_code").distinct()


def places_named_in_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, place_url``: places whose name stands in the text of a post that carries no place.

    Names are those that any post gives a place, local ones included.
    """
    rows = with_parsed(read_records(spark, data_dir).select("value"), NAMED).where(is_post("value", "post")).select("post.*")
    rows = cut_lineage(rows.select("id", "text", "place").dropDuplicates(["id"]))
    names = rows.select(F.col("place.url").alias("key"), F.col("place.name").alias("phrase")).dropna().distinct()
    found = phrases_in_texts(rows.where("place is null and text is not null").select("id", "text"), names)
    return found.withColumnRenamed("key", "place_url")


def population_by_place_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many authors are in each place day by day, counting everyone where they last posted from.

    ``active`` are those of them who posted on that day. Only authors' arrivals and
    departures are counted by place and day, and summed up over the days.
    """
    rows = posts(read_records(spark, data_dir), "created_at", "user.id", "place.url").select(
        "id", F.col("user.id").alias("user_id"), parse_event_time("created_at").alias("event_time"), F.col("place.url").alias("place_url")
    ).dropna()
    daily = rows.groupBy("user_id", utc_day("event_time").alias("day")).agg(F.max_by("place_url", F.struct("event_time", "id")).alias("place_url"))
    daily = cut_lineage(daily.withColumn("left", F.lag("place_url").over(W.partitionBy("user_id").orderBy("day"))))
    # Days without any post have no rows, so days are numbered; there are few, however many posts.
    days = daily.select("day").distinct().withColumn("turn", F.row_number().over(W.orderBy("day")))
    change = F.explode(F.array(
        F.struct("place_url", F.lit(1).alias("people"), F.lit(1).alias("active")),
        F.struct(F.col("left").alias("place_url"), F.lit(-1).alias("people"), F.lit(0).alias("active")),
    )).alias("change")
    changes = daily.select("day", change).where("change.place_url is not null").groupBy("day", "change.place_url").agg(
        F.sum("change.people").alias("people"), F.sum("change.active").alias("active")
    ).join(F.broadcast(days), "day")
    # Who posted again arrives anew, so the same author leaves first wherever they were.
    by_day = W.partitionBy("place_url").orderBy("turn")
    until = F.coalesce(F.lead("turn").over(by_day) - 1, F.lit(days.count()))
    held = changes.select("place_url", "turn", "active", F.sum("people").over(by_day).alias("people"), until.alias("until")).where("people > 0")
    held = held.select("place_url", "people", "active", F.col("turn").alias("since"), F.explode(F.sequence("turn", "until")).alias("turn"))
    active = F.when(F.col("turn") == F.col("since"), F.col("active")).otherwise(0).cast("long").alias("active")
    return held.join(F.broadcast(days), "turn").select("day", "place_url", "people", active)


def place_activity_surges(spark: SparkSession, data_dir: str, least: int = 5, times: int = 3) -> DataFrame:
    """Hours in which a place had at least ``least`` posts and over ``times`` its own hourly mean of the week before.

    A place is judged once it has been known for a week.
    """
    rows = posts(read_records(spark, data_dir), "created_at", "place.url").select(
        "id", utc_hour(parse_event_time("created_at")).alias("hour"), F.col("place.url").alias("place_url")
    ).dropna().distinct()
    counts = rows.groupBy("place_url", "hour").agg(F.count("*").alias("posts")).withColumn("at", F.floor(F.unix_seconds("hour") / 3600))
    place = W.partitionBy("place_url")
    counts = counts.withColumn("past_week", F.coalesce(F.sum("posts").over(place.orderBy("at").rangeBetween(-WEEK_HOURS, -1)), F.lit(0)))
    known = F.col("at") - F.min("at").over(place) >= WEEK_HOURS
    surges = counts.withColumn("known", known).where(F.col("known") & (F.col("posts") >= least) & (F.col("posts") * WEEK_HOURS > F.col("past_week") * times))
    return surges.select("place_url", "hour", "posts", "past_week")
