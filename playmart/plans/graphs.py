"""Artist graphs from listening order: who is played right after whom.

For each user, fact rows are ordered by start time, artist and song; two
consecutive rows with different artists link those artists.  The ordering is
split by (user, hour) so a heavy listener does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions import epoch_ntz, int_div, seconds_between
from playmart.llm.storage import stored
from playmart.operators import star
from playmart.operators.graph import connected_components, pagerank
from playmart.sources import tables


def artist_transitions(songplays: DataFrame) -> DataFrame:
    """(src, dst, weight): one row per pair of artists, with how often a user played one right after the other."""
    order = ["start_time", "artist_id", "song_id"]
    hour = int_div(seconds_between(F.col("start_time"), epoch_ntz()), 3600)
    rows = songplays.select("user_id", *order, hour.alias("hour"))
    within = Window.partitionBy("user_id", "hour").orderBy(*order)
    pairs = rows.select(F.lag("artist_id").over(within).alias("src"), F.col("artist_id").alias("dst"))
    # The first play of an hour follows the last one of the user's hour before.
    ends = rows.groupBy("user_id", "hour").agg(F.min(F.struct(*order))["artist_id"].alias("first"), F.max(F.struct(*order))["artist_id"].alias("last"))
    across = ends.select(F.lag("last").over(Window.partitionBy("user_id").orderBy("hour")).alias("src"), F.col("first").alias("dst"))
    return pairs.unionByName(across).filter("src <> dst").groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def artist_transition_rank(songplays: DataFrame) -> DataFrame:
    """Weighted PageRank of artists on the transition graph (damping 0.85)."""
    nodes = songplays.select(F.col("artist_id").alias("id")).distinct()
    ranks = pagerank(nodes, artist_transitions(songplays))
    return ranks.select(F.col("id").alias("artist_id"), "score")


def artist_communities(songplays: DataFrame) -> DataFrame:
    """Connected components of the undirected transition graph, named by their smallest artist id."""
    nodes = songplays.select(F.col("artist_id").alias("id")).distinct()
    comps = connected_components(nodes, artist_transitions(songplays))
    return comps.select(F.col("id").alias("artist_id"), "component", "component_size")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact's columns that order plays, stored as they are read several times; so plays and songs are joined once."""
    rows = star.songplay_rows(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))
    return stored(rows.select("user_id", "start_time", "artist_id", "song_id"), "artist_plays")


def run_artist_transition_rank(spark, data_dir):
    return artist_transition_rank(_rows(spark, data_dir))


def run_artist_communities(spark, data_dir):
    return artist_communities(_rows(spark, data_dir))


# Connected components as a recursive reachability query (exact, for small graphs).
ARTIST_COMMUNITIES_SQL = """
WITH RECURSIVE
rows AS (
    SELECT e.userId AS user_id, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(e.ts // 1000) AS start_time,
           s.artist_id, s.song_id
    FROM listen_log e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong'
),
o AS (SELECT artist_id,
             LAG(artist_id) OVER (PARTITION BY user_id ORDER BY start_time, artist_id, song_id) AS prev
      FROM rows),
edges AS (SELECT prev AS a, artist_id AS b FROM o WHERE prev IS NOT NULL AND prev <> artist_id
          UNION SELECT artist_id, prev FROM o WHERE prev IS NOT NULL AND prev <> artist_id),
nodes AS (SELECT DISTINCT artist_id FROM rows),
reach(a, b) AS (SELECT artist_id, artist_id FROM nodes
                UNION SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a),
comp AS (SELECT a AS artist_id, MIN(b) AS component FROM reach GROUP BY a)
SELECT artist_id, component, COUNT(*) OVER (PARTITION BY component) AS component_size FROM comp"""
