"""Growing the dictionary of dense ids as new users and movies arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve.operators import ids
from fitserve.plans.history import entity_id_map
from fitserve.plans.refresh import incoming_ratings
from fitserve.plans.store import ModelStore
from fitserve.session import new_run_dir
from fitserve.sources import landing, posts
from fitserve.sources.tables import read_table


def arriving_keys(landing_lines: DataFrame, rating_posts: DataFrame) -> DataFrame:
    """Users and movies named by accepted landed and posted lines: kind, entity_key; repeats included."""
    ratings = incoming_ratings(landing_lines, rating_posts)
    found = [("user", ratings, "user_id"), ("movie", ratings, "movie_id"), ("movie", landing.read_movie_files(landing_lines), "movie_id")]
    users, rated, listed = (rows.select(F.lit(kind).alias("kind"), F.col(key).alias("entity_key")) for kind, rows, key in found)
    return users.unionByName(rated).unionByName(listed)


def extend_entity_id_map(spark: SparkSession, folder: str, store: ModelStore | None = None, model: str = "movie") -> DataFrame:
    """Give newly arrived users and movies the ids that follow those in use.

    Starts from the map of the latest model version and publishes the extended one with the next
    version, so known ids never change. A store without versions first gets the history's own map.
    """
    store = store or ModelStore(spark, new_run_dir(spark, "id-map"))
    if store.latest_version(model) is None:
        entity_id_map(spark, folder, store, model)
    known = store.load_id_map(model)
    arriving = arriving_keys(read_table(spark, folder, "landing_lines"), read_table(spark, folder, "rating_posts"))
    version = store.save_id_map(model, ids.extend_id_map(known, arriving))
    before = known.select("kind", "entity_key", F.lit(False).alias("added"))
    return store.load_id_map(model, version).join(before, ["kind", "entity_key"], "left").select(
        "kind", "entity_key", "dense_id", F.coalesce("added", F.lit(True)).alias("added")
    )


EXTEND_ENTITY_ID_MAP_SQL = f"""
WITH known AS ({ids.ENTITY_ID_MAP_SQL}),
rated AS (
    SELECT user_id, movie_id FROM ({landing.READ_RATING_FILES_SQL})
    UNION ALL SELECT user_id, movie_id FROM ({posts.APPEND_RATINGS_SQL})
),
arriving AS (
    SELECT 'user' AS kind, user_id AS entity_key FROM rated
    UNION SELECT 'movie', movie_id FROM rated
    UNION SELECT 'movie', movie_id FROM ({landing.READ_MOVIE_FILES_SQL})
),
fresh AS (SELECT * FROM arriving ANTI JOIN known USING (kind, entity_key))
SELECT kind, entity_key, dense_id, false AS added FROM known
UNION ALL
SELECT kind, entity_key,
       CAST((SELECT count(*) FROM known k WHERE k.kind = fresh.kind)
            + row_number() OVER (PARTITION BY kind ORDER BY entity_key) - 1 AS INTEGER), true
FROM fresh
"""
