"""Catalogue lookups for recommended and popular songs.

The catalogue may list a song id twice (re-issues under new entry ids).  Where a
single title is wanted, the entry with the smallest ``mid`` represents the song;
it is chosen with a ``min_by`` aggregation, never a per-song sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from encore.operators.joins import join_dimension
from encore.operators.listens import gathered_pairs
from encore.sources.tables import materialize


def first_entries(catalogue: DataFrame, fields: list[str]) -> DataFrame:
    """One row per ``song_id``: ``fields`` of its entry with the smallest ``mid``."""
    pick = F.min_by(F.struct(*fields), F.col("mid")).alias("_entry")
    return (catalogue.groupBy("song_id").agg(pick)
            .select("song_id", *[F.col(f"_entry.{f}").alias(f) for f in fields]))


def coded_first_entries(catalogue: DataFrame, song_dictionary: DataFrame,
                        fields: list[str]) -> DataFrame:
    """``newsongid`` plus ``fields`` of each played song's first catalogue entry."""
    firsts = first_entries(catalogue, fields)
    return firsts.join(song_dictionary.select("song_id", "newsongid"), "song_id")


def song_details(song_codes: DataFrame, coded_catalogue: DataFrame) -> DataFrame:
    """Catalogue entries (``newsongid, mid, title, artist_name, year``) of the given codes.

    ``song_codes`` holds distinct codes; every catalogue entry of a code is kept.
    """
    entries = coded_catalogue.where(F.col("newsongid").isNotNull()).select(
        "newsongid", "mid", "title", "artist_name", "year")
    return join_dimension(entries, song_codes.select("newsongid"), on="newsongid",
                          how="left_semi")


def outer_join_catalogue(scored: DataFrame, coded_catalogue: DataFrame) -> DataFrame:
    """Scored pairs and catalogue entries matched on code; unmatched rows of both sides kept.

    Equal to a full outer join, planned as two skew-safe parts: every scored
    pair left-joined to its entries (a size-checked broadcast, or a shuffle join
    whose skewed partitions adaptive execution splits; a full outer join gets
    neither), plus the entries whose code no pair carries, found with an anti
    join against the distinct codes of the pairs.
    """
    entries = coded_catalogue.select("newsongid", "mid", "title")
    pairs = scored.select("newsongid", "newuserid", "FinalPredictions2")
    matched = join_dimension(pairs, entries, on="newsongid", how="left")
    codes = pairs.select("newsongid").distinct()
    unmatched = entries.join(codes, on="newsongid", how="left_anti").select(
        "newsongid", F.lit(None).cast("int").alias("newuserid"),
        F.lit(None).cast("double").alias("FinalPredictions2"), "mid", "title")
    return (matched.select("newsongid", "newuserid", "FinalPredictions2", "mid", "title")
            .unionByName(unmatched))


def top_played_songs(listens: DataFrame, catalogue: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` songs with most plays, with title, artist and year of their first entry.

    Plays are summed per song with partial aggregation; the top ``n`` is a
    bounded ``TakeOrderedAndProject``, so only ``n`` rows meet the catalogue.
    """
    plays = listens.groupBy("song_id").agg(F.sum("listen_count").alias("plays"))
    top = plays.orderBy(F.desc("plays"), F.asc("song_id")).limit(n)
    w = Window.orderBy(F.desc("plays"), F.asc("song_id"))
    # At most n rows remain, so the unpartitioned window is bounded by n.
    ranked = top.withColumn("rank", F.row_number().over(w).cast("int"))
    # The top holds at most n ids, a proven bound for broadcasting them.
    listed = catalogue.join(F.broadcast(top.select("song_id")), on="song_id", how="left_semi")
    details = first_entries(listed, ["title", "artist_name", "year"])
    return (ranked.join(details, on="song_id", how="left")
            .select("rank", "song_id", "plays", "title", "artist_name", "year"))


def artist_popularity(coded: DataFrame, songs: DataFrame, catalogue: DataFrame, path: str) -> DataFrame:
    """Per artist (null for songs without one): songs, listeners, listens, plays and top song.

    The dictionary ``songs`` holds every song's listens and plays, so the written ``coded`` listens
    are read for listeners only.  They travel as two codes, an artist's being its smallest song code.
    """
    credited = songs.join(first_entries(catalogue, ["artist_name"]), "song_id", "left")
    best = F.min(F.struct((-F.round("plays", 6)).alias("order"), "song_id"))
    totals = credited.groupBy("artist_name").agg(
        F.min("newsongid").alias("artist"), F.count(F.lit(1)).alias("songs"), F.sum("listens").alias("listens"),
        F.sum("plays").alias("plays"), best["song_id"].alias("top_song_id"))
    named = totals.select(F.col("artist_name").alias("_name"), "artist")
    artists = materialize(credited.join(named, F.col("artist_name").eqNullSafe(F.col("_name")))
                          .select("newsongid", "artist"), path)
    heard = join_dimension(coded.select("newsongid", "newuserid"), artists, on="newsongid").drop("newsongid")
    listeners = (gathered_pairs(heard, ("artist", "newuserid"), coded.count()).distinct()
                 .groupBy("artist").agg(F.count(F.lit(1)).alias("listeners")))
    return totals.join(listeners, "artist").select(
        "artist_name", "songs", "listeners", "listens", "plays", "top_song_id")
