"""Linking plays to catalogue records by the words they share.

Two sets of words that are similar enough share at least one of their rarest words, so
records are indexed by a few rare words only, together with their length in seconds.  No
frequent word ever becomes a join key unless a record has no other words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.conform import whole_seconds
from playledger.operators.joins import catalogue_join
from playledger.operators.star import MATCH_KEYS, catalogue_keys, filter_plays

#: Least similarity, as a fraction of whole numbers: words in both over words in either.
LEAST = (3, 5)
BAG = ["secs", "words"]


def words_of(*texts: str) -> Column:
    """The sorted distinct lower-case pieces between the spaces of some texts."""
    return F.array_sort(F.array_distinct(F.filter(F.split(F.lower(F.concat_ws(" ", *texts)), " "), lambda w: w != "")))


def _rare_words(bags: DataFrame, known: DataFrame) -> DataFrame:
    """Each bag with its rarest words, one row each: as many as a similar bag can't do without.

    ``known`` counts words in the catalogue.  Words it lacks are the rarest of all but
    lead nowhere, so they only take up places.
    """
    size = F.size("words")
    needed = size - F.ceil(size * LEAST[0] / LEAST[1]) + 1
    found = catalogue_join(bags.select(*BAG, F.explode("words").alias("word")), known, ["word"], distinct=True)
    ranked = found.groupBy(*BAG).agg(F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("ranked"))
    places = F.greatest(needed - size + F.size("ranked"), F.lit(0))
    return ranked.select(*BAG, F.explode(F.slice("ranked", F.lit(1), places.cast("int"))).alias("rare")).select(*BAG, "rare.word")


def link_misspelt_plays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The most similar song for plays whose texts match no catalogue record exactly.

    Candidates last equally many whole seconds and share at least three fifths of the words
    in title and artist name, whatever their case and order.  One row per (song, artist,
    length_s) with a candidate: song_id (ties go to the least), similarity and the number of
    plays.  Plays and records with a null in these columns never match.
    """
    keys = ["song", "artist", "length_s"]
    secs = whole_seconds(F.col("length"), "truncate").cast("bigint")
    plays = filter_plays(events).select("song", "artist", secs.alias("length_s")).dropna()
    counted = plays.groupBy(*keys).agg(F.count(F.lit(1)).alias("plays"))
    exact = catalogue_keys(catalogue).select(*[F.col(k).alias(c) for k, c in zip(MATCH_KEYS, keys)]).withColumn("length_s", F.col("length_s").cast("bigint"))
    missed = counted.join(exact, keys, "left_anti").withColumn("words", words_of("song", "artist"))

    records = catalogue.dropna(subset=["title", "artist_name", "duration"]).select(
        "song_id", whole_seconds(F.col("duration"), "truncate").cast("bigint").alias("secs"), words_of("title", "artist_name").alias("words")
    )
    # Songs with the same words are equally similar to any play, so the least id stands for all.
    songs = records.groupBy(*BAG).agg(F.min("song_id").alias("song_id"))
    wanted = missed.select(F.col("length_s").alias("secs"), "words").distinct()
    known = songs.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("uses"))

    index = _rare_words(songs, known).withColumnRenamed("words", "song_words")
    pairs = _rare_words(wanted, known).join(index, ["secs", "word"])
    both = F.size(F.array_intersect("words", "song_words"))
    either = F.size("words") + F.size("song_words") - both
    near = pairs.where(both * LEAST[1] >= either * LEAST[0]).select(*BAG, "song_words", (both / either).alias("similarity")).distinct()
    named = near.join(songs.withColumnRenamed("words", "song_words"), ["secs", "song_words"])
    best = named.groupBy(*BAG).agg(F.min(F.struct((-F.col("similarity")).alias("less"), "song_id")).alias("best"))
    linked = missed.join(best.withColumnRenamed("secs", "length_s"), ["length_s", "words"])
    return linked.select(*keys, "best.song_id", (-F.col("best.less")).alias("similarity"), "plays")


# Reference SQL (DuckDB): all pairs of equal length.
LINK_MISSPELT_PLAYS_SQL = """
WITH records AS (
  SELECT song_id, title, artist_name, CAST(trunc(CAST(duration AS DECIMAL(18,5))) AS BIGINT) AS secs,
         list_distinct(list_filter(string_split(lower(title || ' ' || artist_name), ' '), lambda w: w <> '')) AS words
  FROM song_records WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
), plays AS (
  SELECT song, artist, CAST(trunc(CAST(length AS DECIMAL(18,5))) AS BIGINT) AS length_s, count(*) AS plays,
         list_distinct(list_filter(string_split(lower(song || ' ' || artist), ' '), lambda w: w <> '')) AS words
  FROM listen_events WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
  GROUP BY ALL
), pairs AS (
  SELECT p.*, r.song_id, len(list_intersect(p.words, r.words)) AS shared, len(p.words) + len(r.words) AS total
  FROM plays p JOIN records r ON r.secs = p.length_s
  WHERE NOT EXISTS (SELECT 1 FROM records e WHERE e.title = p.song AND e.artist_name = p.artist AND e.secs = p.length_s)
)
SELECT song, artist, length_s,
       arg_min(song_id, (-CAST(shared AS DOUBLE) / (total - shared), song_id)) AS song_id,
       max(CAST(shared AS DOUBLE) / (total - shared)) AS similarity, any_value(plays) AS plays
FROM pairs WHERE 5 * shared >= 3 * (total - shared) GROUP BY song, artist, length_s
"""
