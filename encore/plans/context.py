"""Shared preparation of a listens table for the jobs.

:class:`ListenContext` loads play counts, keeps the listens, builds and writes
the user and song dictionaries in the job's run folder, and exposes the coded
listens, the reproducible train/test split and baseline inputs.  Everything
is lazy except the dictionaries, which every coded view needs, and the ratings
that training and test listens are read from.

With the session setting ``encore.indexedListens``, a folder that ``prepare_indexed_listens``
wrote, jobs start from its stored listens and dictionaries and build none.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from encore.operators.dictionary import Dictionaries
from encore.operators.indexed import IndexedListens
from encore.operators.listens import LISTEN_COLUMNS, listens as keep_listens, with_split
from encore.session import run_folder
from encore.sources.tables import load_table, materialize

INDEXED_SETTING = "encore.indexedListens"


@dataclass
class ListenContext:
    spark: SparkSession
    tables_dir: str
    folder: str
    play_counts: DataFrame
    listens: DataFrame
    _dicts: Dictionaries | None = field(default=None, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str, job: str,
             play_counts: DataFrame | None = None, folder: str | None = None) -> "ListenContext":
        """Context over ``play_counts`` (default: the folder's table), writing to ``folder``."""
        stored = spark.conf.get(INDEXED_SETTING, None)
        if play_counts is None and stored:
            return cls.stored(IndexedListens(spark, stored), tables_dir, job)
        if play_counts is None:
            play_counts = load_table(spark, tables_dir, "play_counts")
        return cls(spark, tables_dir, folder or run_folder(spark, job), play_counts,
                   keep_listens(play_counts))

    @classmethod
    def stored(cls, store: IndexedListens, tables_dir: str, job: str) -> "ListenContext":
        """Context over stored indexed listens and their dictionaries."""
        coded = store.listens()
        ctx = cls(store.spark, tables_dir, run_folder(store.spark, job), coded, coded.select(*LISTEN_COLUMNS),
                  store.dictionaries())
        ctx.coded = ctx.ratings = coded
        ctx.split_ratings = with_split(coded)
        return ctx

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.tables_dir, name)

    @property
    def dictionaries(self) -> Dictionaries:
        if self._dicts is None:
            self._dicts = Dictionaries.build(self.listens, self.folder)
        return self._dicts

    @cached_property
    def coded(self) -> DataFrame:
        """Listens with ``newuserid`` and ``newsongid``."""
        return self.dictionaries.encode(self.listens)

    @cached_property
    def ratings(self) -> DataFrame:
        """Coded listens without their text ids, written once: model jobs pass over them several times."""
        return materialize(self.dictionaries.codes(self.listens), f"{self.folder}/ratings")

    @cached_property
    def split_ratings(self) -> DataFrame:
        """``ratings`` with ``is_training``, worked out and written once."""
        return materialize(with_split(self.dictionaries.codes(self.listens)), f"{self.folder}/split_ratings")

    @property
    def training(self) -> DataFrame:
        return self.split_ratings.where("is_training").drop("is_training")

    @property
    def test(self) -> DataFrame:
        return self.split_ratings.where("NOT is_training").drop("is_training")

    # Statistics over all listens, read from the dictionaries' per-id sums.
    @property
    def song_stats(self) -> DataFrame:
        return self.dictionaries.songs.select(
            "newsongid", F.col("listens").alias("usercount"),
            F.col("plays").alias("songlistensum"))

    @property
    def user_stats(self) -> DataFrame:
        return self.dictionaries.users.select(
            "newuserid", F.col("listens").alias("songcount"),
            F.col("plays").alias("userlistensum"))

    @property
    def mu(self) -> Column:
        """Mean play count of all listens, as a scalar subquery over a dictionary's sums."""
        table = self.dictionaries.covering()
        return table.select(F.try_divide(F.sum("plays"), F.sum("listens"))).scalar()

    @property
    def song_means(self) -> DataFrame:
        return self.dictionaries.songs.select(
            "newsongid", F.try_divide(F.col("plays"), F.col("listens")).alias("songavg"))

    @property
    def user_means(self) -> DataFrame:
        return self.dictionaries.users.select(
            "newuserid", F.try_divide(F.col("plays"), F.col("listens")).alias("useravg"))
