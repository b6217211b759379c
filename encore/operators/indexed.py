"""Indexed listens kept from one delivery to the next.

``<root>/listens/delivery=<n>`` holds the coded listens of delivery ``n``, and
``<root>/dictionaries/<n>`` the dictionary as it stands after it.  A new delivery looks its ids
up in the latest dictionary: known users and songs keep their codes, so models and messages
made with them stay valid, and new ids continue each numbering.  The dictionary is written
before the listens; a delivery counts once its listens are there, and one that failed half-way
is written again under the same number.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from encore.operators.dictionary import Dictionaries, id_counts, rank_all_kinds, read_dictionary
from encore.operators.listens import LISTEN_COLUMNS
from encore.sources.tables import materialize, write_table

INDEXED_COLUMNS = [*LISTEN_COLUMNS, "newuserid", "newsongid"]


def extend_dictionary(known: DataFrame, listens: DataFrame, folder: str) -> None:
    """Write to ``folder`` the dictionary ``known`` with the ids and counts of more ``listens``.

    New ids are numbered after the known ones, most listens first, then by id.
    """
    counts = id_counts(listens, f"{folder}/id_counts")
    key = ["kind", "id"]
    new = materialize(counts.join(known.select(*key), key, "left_anti"), f"{folder}/new_counts")
    ranked = rank_all_kinds(new, f"{folder}/new_codes")
    sizes = known.groupBy("kind").agg((F.max("code") + 1).alias("_next"))      # one row a kind
    appended = ranked.join(F.broadcast(sizes), "kind", "left").withColumn(
        "code", F.col("code") + F.coalesce("_next", F.lit(0)))
    more = counts.select(*key, F.col("listens").alias("_listens"), F.col("plays").alias("_plays"))
    kept = known.join(more, key, "left").withColumns({
        "listens": F.col("listens") + F.coalesce("_listens", F.lit(0)),
        "plays": F.col("plays") + F.coalesce("_plays", F.lit(0.0))})
    columns = ["kind", "id", "code", "listens", "plays"]
    write_table(kept.select(*columns).unionByName(appended.select(*columns)), f"{folder}/dictionary",
                partition_by=["kind"])


class IndexedListens:
    """A growing store of coded listens and their dictionaries under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _deliveries(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/listens")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def latest(self) -> int | None:
        """Number of the last complete delivery; None before the first."""
        found = self._deliveries()
        # A first delivery may hold no listens.
        return None if found is None else found.select(F.max("delivery")).first()[0] or 0

    def _require(self) -> int:
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"no indexed listens under {self.root}")
        return latest

    def dictionaries(self) -> Dictionaries:
        """The current dictionaries."""
        return Dictionaries.load(self.spark, f"{self.root}/dictionaries/{self._require()}")

    def listens(self) -> DataFrame:
        """All stored listens with their codes."""
        self._require()
        return self._deliveries().select(*INDEXED_COLUMNS)

    def add(self, listens: DataFrame) -> "IndexedListens":
        """Append a delivery of listens; an empty one changes nothing."""
        latest = self.latest()
        if latest is not None and listens.isEmpty():
            return self
        number = 0 if latest is None else latest + 1
        folder = f"{self.root}/dictionaries/{number}"
        if latest is None:
            current = Dictionaries.build(listens, folder)
        else:
            known = read_dictionary(self.spark, f"{self.root}/dictionaries/{latest}/dictionary")
            extend_dictionary(known, listens, folder)
            current = Dictionaries.load(self.spark, folder)
        write_table(current.encode(listens).select(*INDEXED_COLUMNS), f"{self.root}/listens/delivery={number}")
        return self
