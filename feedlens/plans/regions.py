"""Queries that analyze geotagged posts using the stored region centers."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.jobs.geo_clusters import write_cluster_listing
from feedlens.operators.classification import mood
from feedlens.operators.clustering import homes, movement, regions
from feedlens.plans import sql
from feedlens.plans.inputs import read_lexicon, read_points
from feedlens.sources.geo import parse_geo_lines
from feedlens.sources.tables import read_centers, read_table
from feedlens.storage import create_scratch_dir

_ASSIGNED = f"{sql.GEO_LINES}, assigned AS {sql.with_nearest_center('points')}"


def geo_parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse geotagged post lines into typed columns, flagging invalid lines."""
    return parse_geo_lines(read_table(spark, data_dir, "geo_lines")).drop("line")


GEO_PARSE_LINES_SQL = f"""WITH {sql.GEO_LINES}
    SELECT line_id, coalesce(is_valid, false) AS is_valid, x, y, ts_raw, user_id, spam, message,
        last_field
    FROM geo_lines LEFT JOIN points USING (line_id)"""


def kmeans_assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geotagged message with its nearest center and the distance to it."""
    assigned = regions.assign_nearest_center(
        read_points(spark, data_dir), read_centers(spark, data_dir)
    )
    return assigned.select("line_id", "x", "y", "message", "center_id", "distance")


KMEANS_ASSIGN_NEAREST_SQL = f"""WITH {_ASSIGNED}
    SELECT line_id, x, y, message, center_id, distance FROM assigned"""


def geo_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report of all messages by region and return its lines."""
    points = read_points(spark, data_dir).select("line_id", "x", "y", "last_field")
    output_dir = create_scratch_dir(spark, "cluster-report")
    report = write_cluster_listing(points, read_centers(spark, data_dir), output_dir)
    return report.select("line_id", "center_id", "list_position", "report_line")


GEO_CLUSTER_REPORT_SQL = f"""WITH {_ASSIGNED}
    SELECT line_id, center_id, row_number() OVER (ORDER BY center_id, line_id) AS list_position,
        'Tweet' || last_field || ' is in cluster ' || center_id AS report_line
    FROM assigned"""


def kmeans_cost_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cluster size, cost, maximum distance and drift for each stored center."""
    return regions.cost_by_center(
        read_points(spark, data_dir), read_centers(spark, data_dir)
    )


KMEANS_COST_BY_CENTER_SQL = f"""WITH {_ASSIGNED}
    SELECT *, sum(cost) OVER () AS total_cost FROM (
        SELECT center_id, count(line_id) AS n_points, coalesce(sum(squared_distance), 0) AS cost,
            max(distance) AS max_distance,
            sqrt((avg(a.x) - g.x) ** 2 + (avg(a.y) - g.y) ** 2) AS drift
        FROM geo_centers g LEFT JOIN assigned a USING (center_id) GROUP BY center_id, g.x, g.y)"""


def kmeans_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the stored regions using all points."""
    return regions.silhouette_scores(
        read_points(spark, data_dir), read_centers(spark, data_dir)
    )


def geo_cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most distant messages per cluster, to find wrong or swapped coordinates."""
    outliers = regions.find_outliers(
        read_points(spark, data_dir), read_centers(spark, data_dir)
    )
    return outliers.select(
        "center_id", "outlier_rank", "line_id", "x", "y", "distance", "message"
    )


GEO_CLUSTER_OUTLIERS_SQL = f"""WITH {_ASSIGNED}
    SELECT center_id, row_number() OVER farthest::INT AS outlier_rank, line_id, x, y, distance,
        message
    FROM assigned WINDOW farthest AS (PARTITION BY center_id ORDER BY distance DESC, line_id)
    QUALIFY outlier_rank <= 100"""


def geo_swapped_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely swapped coordinates: points whose (y, x) grid cell is far denser than (x, y)."""
    return regions.find_swapped_coordinates(
        read_points(spark, data_dir).select("line_id", "x", "y")
    )


GEO_SWAPPED_POINTS_SQL = f"""WITH {sql.GEO_LINES},
    cells AS (SELECT floor(x) AS i, floor(y) AS j, count(*) AS n FROM points GROUP BY ALL)
    SELECT line_id, x, y, own.n AS n_here, mirror.n AS n_swapped
    FROM points JOIN cells own ON own.i = floor(x) AND own.j = floor(y)
    JOIN cells mirror ON mirror.i = floor(y) AND mirror.j = floor(x)
    WHERE mirror.n >= 20 * own.n"""


def region_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags per region, with their counts across all regions."""
    return regions.top_tags_by_region(
        read_points(spark, data_dir), read_centers(spark, data_dir)
    )


REGION_TOP_HASHTAGS_SQL = f"""WITH {_ASSIGNED},
    counts AS (
        SELECT center_id, tag, count(*) AS n_occurrences,
            (sum(count(*)) OVER (PARTITION BY tag))::BIGINT AS n_everywhere
        FROM (SELECT center_id, unnest({sql.tags("message")}) AS tag FROM assigned)
        GROUP BY center_id, tag)
    {sql.top_ten("FROM counts", group="center_id")}"""


def region_spam_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user counts and the share of messages flagged as spam per region."""
    return regions.spam_profiles(
        read_points(spark, data_dir), read_centers(spark, data_dir)
    )


REGION_SPAM_PROFILE_SQL = f"""WITH {_ASSIGNED}
    SELECT center_id, count(line_id) AS n_points, count(DISTINCT user_id) AS n_users,
        count(spam) AS n_flagged, count(*) FILTER (spam = 1) AS n_spam,
        count(DISTINCT user_id) FILTER (spam = 1) AS n_spam_users, avg(spam) AS spam_share
    FROM geo_centers LEFT JOIN assigned USING (center_id) GROUP BY center_id"""


def user_home_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's home region, the fallback for their posts without coordinates."""
    return homes.home_regions(
        read_table(spark, data_dir, "posts"), read_centers(spark, data_dir)
    )


USER_HOME_REGIONS_SQL = f"""WITH {sql.POSTS},
    visits AS (SELECT user_id, center_id, count(*) AS n FROM {sql.with_nearest_center("located")} GROUP BY ALL)
    SELECT user_id, n_posts, coalesce(sum(n), 0)::BIGINT AS n_located, count(n) AS n_regions,
        first(center_id ORDER BY n DESC, center_id) AS home_center_id,
        coalesce(max(n), 0) AS n_at_home
    FROM (SELECT user_id, count(*) AS n_posts FROM posts WHERE user_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN visits USING (user_id) GROUP BY user_id, n_posts"""


def post_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post a region from its coordinates, falling back to the user's home region."""
    posts = read_table(spark, data_dir, "posts")
    centers = read_centers(spark, data_dir)
    return homes.assign_post_regions(
        posts.select("post_id", "user_id", "geo"), centers
    ).drop("geo")


POST_REGIONS_SQL = f"""WITH {sql.POSTS}
    SELECT post_id, user_id, center_id, 'position' AS placed_by FROM {sql.with_nearest_center("located")}
    UNION ALL
    SELECT post_id, user_id, home_center_id, if(n_located > 0, 'home', NULL)
    FROM posts LEFT JOIN ({USER_HOME_REGIONS_SQL}) USING (user_id)
    WHERE (isfinite(geo.x) AND isfinite(geo.y)) IS NOT TRUE"""


def user_region_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user moves between regions. High counts suggest a boundary splits a single locality."""
    posts = read_table(spark, data_dir, "posts")
    return movement.author_moves(posts, read_centers(spark, data_dir))


USER_REGION_MOVES_SQL = f"""WITH {sql.POSTS},
    stays AS (
        SELECT user_id, ts, center_id AS to_center_id
        FROM {sql.with_nearest_center("located")} WHERE ts IS NOT NULL AND user_id IS NOT NULL)
    SELECT from_center_id, to_center_id, count(*) AS n_moves, count(DISTINCT user_id) AS n_users
    FROM (SELECT *, lag(to_center_id) OVER in_time AS from_center_id
          FROM stays WINDOW in_time AS (PARTITION BY user_id ORDER BY ts, to_center_id))
    WHERE from_center_id <> to_center_id GROUP BY ALL"""


def hashtag_region_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's first occurrence per region and the delay from its first one overall."""
    return movement.tag_spread(
        read_table(spark, data_dir, "posts"), read_centers(spark, data_dir)
    )


HASHTAG_REGION_SPREAD_SQL = f"""WITH {sql.POSTS}
    SELECT *, first_ms - min(first_ms) OVER (PARTITION BY tag) AS delay_ms
    FROM (SELECT tag, center_id, count(*) AS n_occurrences,
            floor(epoch_us(min(ts)) / 1000)::BIGINT AS first_ms
          FROM (SELECT ts, center_id, unnest(tags) AS tag FROM {sql.with_nearest_center("located")})
          WHERE ts IS NOT NULL GROUP BY ALL)"""


def region_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly sentiment per region using the stored lexicon."""
    posts = read_table(spark, data_dir, "posts")
    lexicon = read_lexicon(spark, data_dir)
    return mood.hourly_region_sentiment(posts, read_centers(spark, data_dir), lexicon)


REGION_HOURLY_SENTIMENT_SQL = f"""WITH {sql.POSTS}, placed AS {sql.with_nearest_center("located")}
    SELECT *, n_positive / n_posts AS positive_share,
        sum(n_positive) OVER same_hour / sum(n_posts) OVER same_hour AS hour_positive_share
    FROM (SELECT {sql.period_start("ts", 3600)} AS hour_start_ms, center_id, count(*) AS n_posts,
            count(*) FILTER (margin > 0) AS n_positive
          FROM {sql.with_sentiment_scores("placed", "text")} WHERE ts IS NOT NULL GROUP BY ALL)
    WINDOW same_hour AS (PARTITION BY hour_start_ms)"""
