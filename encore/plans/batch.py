"""Batch jobs over a folder of tables: dictionaries, statistics and catalogue reports.

Every job takes a session and the folder holding the input tables
(``play_counts``, ``song_catalogue``, ``stored_events``, ``listen_messages``)
and returns a DataFrame.  Intermediate and output tables go to a new run folder
under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from encore.operators import catalogue as cat
from encore.operators import ranking, stats
from encore.operators.dictionary import fit_catalogue_dictionary
from encore.operators.indexed import IndexedListens
from encore.operators.joins import join_dimension
from encore.operators.listens import (
    LISTEN_COLUMNS, gathered_pairs, is_rating, listens, rejected_listens, repair_ids, union_events, with_split,
)
from encore.plans.context import ListenContext
from encore.schemas import CATALOGUE, EVENT_DOCUMENT, LISTENS
from encore.session import run_folder
from encore.sources.store import conform
from encore.sources.tables import load_table, write_table


# ---------------------------------------------------------------- loading

def conform_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored event documents bound by name to the typed event schema.

    Codes must be whole numbers in int range; a violation fails the job rather
    than changing a code.
    """
    return conform(load_table(spark, tables_dir, "stored_events"), EVENT_DOCUMENT)


def load_listens_with_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The play counts bound by name to the fixed listens schema."""
    return conform(load_table(spark, tables_dir, "play_counts"), LISTENS)


def load_catalogue_with_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The song catalogue bound by name to the fixed catalogue schema."""
    return conform(load_table(spark, tables_dir, "song_catalogue"), CATALOGUE)


# ---------------------------------------------------------------- dictionaries

def index_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User dictionary (``user_id, newuserid, listens``), saved as a table."""
    ctx = ListenContext.open(spark, tables_dir, "index_users")
    return ctx.dictionaries.users.select("user_id", "newuserid", "listens")


def index_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song dictionary (``song_id, newsongid, listens``), saved as a table."""
    ctx = ListenContext.open(spark, tables_dir, "index_songs")
    return ctx.dictionaries.songs.select("song_id", "newsongid", "listens")


def index_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue entry with the shared listens song code (null if never played)."""
    ctx = ListenContext.open(spark, tables_dir, "index_catalogue")
    coded = ctx.dictionaries.encode_catalogue(ctx.table("song_catalogue"))
    return coded.select(*[f.name for f in CATALOGUE.fields], "newsongid")


def index_catalogue_separate_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue codes fitted on the catalogue alone; not comparable with listen codes."""
    ctx = ListenContext.open(spark, tables_dir, "index_catalogue_separate_fit")
    catalogue = ctx.table("song_catalogue")
    codes = fit_catalogue_dictionary(catalogue, f"{ctx.folder}/catalogue_dictionary")
    return join_dimension(catalogue.select("mid", "song_id"),
                          codes.select("song_id", "newsongid"), on="song_id"
                          ).select("mid", "song_id", "newsongid")


def prepare_indexed_listens(spark: SparkSession, tables_dir: str,
                            output: str | None = None) -> DataFrame:
    """Index listens and catalogue with one shared dictionary and store them.

    Writes the indexed listens and their dictionaries as a store that later deliveries
    extend (:class:`encore.operators.indexed.IndexedListens`), ``rejected_listens`` (rows with
    a null id or count) and ``indexed_catalogue``, under ``output`` or a new run folder, and
    returns the stored indexed listens.
    """
    play_counts = load_listens_with_schema(spark, tables_dir)
    catalogue = load_catalogue_with_schema(spark, tables_dir)
    folder = output or run_folder(spark, "prepare_indexed_listens")
    store = IndexedListens(spark, folder).add(listens(play_counts))
    write_table(rejected_listens(play_counts), f"{folder}/rejected_listens")
    write_table(store.dictionaries().encode_catalogue(catalogue), f"{folder}/indexed_catalogue")
    return store.listens()


def extend_indexed_listens(spark: SparkSession, store: str, delivery: DataFrame) -> DataFrame:
    """Index a new ``delivery`` of play counts on top of the listens stored under ``store``.

    Known users and songs keep their codes and new ones are appended, so models and messages
    made with the stored codes stay valid.  Returns all stored listens.
    """
    return IndexedListens(spark, store).add(listens(delivery)).listens()


def clean_rating_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and plays per listener and song, from repaired ids and each record once.

    Records with an impossible id or count are written, as exported, to ``rejects``.
    """
    folder = run_folder(spark, "clean_rating_matrix")
    records = load_table(spark, tables_dir, "play_counts").select(*LISTEN_COLUMNS).distinct()
    judged = repair_ids(records)
    good = is_rating()
    write_table(judged.where(~good).select(*LISTEN_COLUMNS), f"{folder}/rejects")
    return (judged.where(good).groupBy(F.col("_user").alias("user_id"), F.col("_song").alias("song_id"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum("listen_count").alias("plays")))


def listen_rejects_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play-count rows that are not listens, counted by the first missing field.

    A data-quality report for the export: ``reason`` is ``user_id``, ``song_id``
    or ``listen_count``, whichever is null first in that order.
    """
    rejected = rejected_listens(load_table(spark, tables_dir, "play_counts"))
    reason = (F.when(F.col("user_id").isNull(), F.lit("user_id"))
              .when(F.col("song_id").isNull(), F.lit("song_id"))
              .otherwise(F.lit("listen_count")))
    return rejected.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listens with ``is_training``: the reproducible 80/20 hash split on ``tid``."""
    ctx = ListenContext.open(spark, tables_dir, "train_test_split")
    return with_split(ctx.listens)


def union_history_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded listen history followed by every stored event; nothing removed."""
    ctx = ListenContext.open(spark, tables_dir, "union_history_events")
    stored = conform(ctx.table("stored_events"), EVENT_DOCUMENT)
    return union_events(ctx.coded, stored)


# ---------------------------------------------------------------- statistics

def listen_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: number of listens, total plays and the mean play count."""
    ctx = ListenContext.open(spark, tables_dir, "listen_totals")
    return stats.listen_totals(ctx.listens)


def song_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per song code: listens, plays, mean plays and offset from the global mean."""
    ctx = ListenContext.open(spark, tables_dir, "song_bias")
    return stats.song_bias(ctx.song_stats, ctx.mu)


def user_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user code, in code order: listens, plays, mean plays and offset from the global mean."""
    ctx = ListenContext.open(spark, tables_dir, "user_bias")
    return stats.user_bias(ctx.user_stats, ctx.mu).orderBy("newuserid")


def song_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per song code: listen rows (``usercount``) and total plays (``popularsong``)."""
    ctx = ListenContext.open(spark, tables_dir, "song_popularity")
    return ctx.song_stats.select("newsongid", "usercount",
                                 F.col("songlistensum").alias("popularsong"))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user code: listen rows (``songcount``) and total plays."""
    ctx = ListenContext.open(spark, tables_dir, "user_activity")
    return ctx.user_stats.select("newuserid", "songcount",
                                 F.col("userlistensum").alias("total_listen_counts"))


def listen_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct play count: how many listens carry it."""
    ctx = ListenContext.open(spark, tables_dir, "listen_count_histogram")
    return stats.listen_count_histogram(ctx.listens)


def song_mean_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per song code: listen rows and mean plays per listen."""
    ctx = ListenContext.open(spark, tables_dir, "song_mean_listens")
    return ctx.song_stats.select(
        "newsongid", "usercount",
        F.try_divide(F.col("songlistensum"), F.col("usercount")).alias("songavg"))


def join_listens_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listen with its song's count, sum, mean and offset from the global mean."""
    ctx = ListenContext.open(spark, tables_dir, "join_listens_bias")
    bias = stats.song_bias(ctx.song_stats, ctx.mu)
    joined = join_dimension(ctx.coded.select("tid", "newuserid", "newsongid", "listen_count"),
                            bias, on="newsongid")
    return joined.select("tid", "newuserid", "newsongid", "listen_count", "usercount",
                         "songlistensum", "songavg", "avgsongdiff")


def user_song_affinity(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Each user's ``n`` most played songs with the share of the user's plays they take.

    Flags single-song listeners before recommending to them.  Plays are summed
    per (user, song) and per user with partial aggregation; the top ``n`` per user
    is a row-number filter that Spark limits inside each task before the shuffle.
    Ties on plays are broken by song code; the share is null when the user's
    plays sum to zero.
    """
    ctx = ListenContext.open(spark, tables_dir, "user_song_affinity")
    listened = gathered_pairs(ctx.ratings.select("newuserid", "newsongid", "listen_count"))
    pairs = listened.groupBy("newuserid", "newsongid").agg(F.sum("listen_count").alias("plays"))
    top = ranking.top_n_per_user(pairs, "plays", n)
    totals = ctx.user_stats.select("newuserid", F.col("userlistensum").alias("user_plays"))
    joined = join_dimension(top, totals, on="newuserid")
    return joined.select("newuserid", "position", "newsongid", "plays",
                         F.try_divide(F.col("plays"), F.col("user_plays")).alias("share"))


def approx_song_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per song id: estimated distinct listeners (HyperLogLog, about 1% error)."""
    ctx = ListenContext.open(spark, tables_dir, "approx_song_listeners")
    return stats.approx_listeners(ctx.listens)


def top_songs_with_details(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most played songs with title, artist and year of their first entry."""
    ctx = ListenContext.open(spark, tables_dir, "top_songs_with_details")
    return cat.top_played_songs(ctx.listens, ctx.table("song_catalogue"), n)


def artist_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist: songs, listeners, listens, plays and the most played song."""
    ctx = ListenContext.open(spark, tables_dir, "artist_popularity")
    return cat.artist_popularity(ctx.ratings, ctx.dictionaries.songs, ctx.table("song_catalogue"),
                                 f"{ctx.folder}/song_artists")
