"""Id dictionaries: dense integer codes for user and song ids.

A code is the 0-based rank of an id by its number of listens, descending, ties
broken by the id in binary order.  The most active user and the most played song
get code 0, and codes run without gaps.  One dictionary per kind is shared by
the listens and the catalogue, so a code always means the same song.

The dictionary is built as a table, never on the driver: listens are counted
per id (map-side partial counts absorb hot ids), the counts are ranked with the
range-partitioned :func:`encore.operators.ordering.ordered_values`, and the
result is written next to the job's other outputs.  Per-id play sums ride along
in the same aggregation, so song and user statistics need no second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from encore.operators.joins import fits_broadcast, join_dimension
from encore.operators.ordering import ordered_values
from encore.session import shuffle_partitions
from encore.sources.tables import materialize, write_table

# Ids per range partition when ranking a written table of counts; overridable
# per session with spark.conf.set("encore.dictionary.rowsPerPartition", ...).
ROWS_PER_PARTITION = 2_000_000

# Listens that one task joins with a dictionary.
LISTENS_PER_TASK = 2_000_000

DICTIONARY_COLUMNS = "id string, code int, listens long, plays double, kind string"


def id_hash(name: str) -> Column:
    """64-bit hash of an id."""
    return F.xxhash64(name)


def join_codes(listens: DataFrame, table: DataFrame, key: str, *code: str) -> DataFrame:
    """``listens`` with the ``code`` columns in place of ``key``; ``table`` holds all and each id's ``listens``.

    Every task joins a bounded number of listens, however many there are: those of an id with
    more than a task's share are dealt over several tasks, which all get its code.
    A task looks its codes up in a hash table, so the listens need not be sorted.
    """
    codes = table.select(key, *code)
    if fits_broadcast(codes):
        return join_dimension(listens, codes, key).drop(key)
    total = table.agg(F.sum("listens")).first()[0] or 0
    tasks = max(shuffle_partitions(listens.sparkSession), -(-total // LISTENS_PER_TASK))
    often = F.col("listens") > total / tasks
    # Fewer ids than tasks have more than a task's share.
    busy = [row[0] for row in table.where(often).select(key).collect()]
    if not busy:
        return listens.repartition(tasks, key).join(codes.hint("shuffle_hash"), key).drop(key)
    dealt = listens.withColumn("_deal", F.when(F.col(key).isin(busy), F.pmod(F.xxhash64("tid"), F.lit(tasks)))
                               .otherwise(0).cast("int"))
    deals = F.sequence(F.lit(0), F.when(often, F.lit(tasks - 1)).otherwise(0))
    copies = table.select(key, *code, F.explode(deals).alias("_deal"))
    return dealt.repartition(tasks, key, "_deal").join(copies.hint("shuffle_hash"), [key, "_deal"]).drop(key, "_deal")


def range_partitions(counts: DataFrame) -> int:
    """Range partitions for ranking ``counts`` (a written table, counted from metadata).

    Sized by the number of ids, so each ranking task holds a bounded number of
    rows however large the dictionary grows.
    """
    per_partition = int(counts.sparkSession.conf.get("encore.dictionary.rowsPerPartition",
                                                     str(ROWS_PER_PARTITION)))
    return max(1, -(-counts.count() // per_partition))


def id_counts(listens: DataFrame, path: str) -> DataFrame:
    """Listens and plays per user id and per song id, from one scan of the listens.

    A grouping-sets aggregation counts both kinds in the same pass; the result
    (one row per distinct id) is written with a ``kind`` column.
    """
    counts = (listens.groupingSets([["user_id"], ["song_id"]], "user_id", "song_id")
              .agg(F.count(F.lit(1)).alias("listens"), F.sum("listen_count").alias("plays"),
                   F.grouping_id().alias("_set")))
    kind = F.when(F.col("_set") == 1, F.lit("user")).otherwise(F.lit("song"))
    table = counts.select(kind.alias("kind"),
                          F.coalesce("user_id", "song_id").alias("id"), "listens", "plays")
    return materialize(table, path)


def rank_counts(counts: DataFrame, id_col: str, code_col: str, path: str) -> DataFrame:
    """Write and return ``(id_col, code_col, listens, plays)`` ranked into dense codes."""
    ranked = ordered_values(counts, [F.desc("listens"), F.asc(id_col)], "_position",
                            stage_path=f"{path}-staged", kind="row_number")
    table = ranked.select(id_col, (F.col("_position") - 1).cast("int").alias(code_col),
                          "listens", "plays")
    return materialize(table, path)


def rank_all_kinds(counts: DataFrame, path: str) -> DataFrame:
    """Dense codes for every kind of id in one ordered pass, written partitioned by kind.

    Rows are numbered along ``(kind, listens desc, id)``; each kind's codes start
    at 0 by subtracting the kind's first position (a table of one row per kind,
    broadcast on that bound).
    """
    ranked = ordered_values(counts, [F.asc("kind"), F.desc("listens"), F.asc("id")],
                            "_position", stage_path=f"{path}-staged", kind="row_number",
                            partitions=range_partitions(counts))
    firsts = ranked.groupBy("kind").agg(F.min("_position").alias("_first"))
    coded = ranked.join(F.broadcast(firsts), on="kind").select(
        "kind", "id", (F.col("_position") - F.col("_first")).cast("int").alias("code"),
        "listens", "plays")
    write_table(coded, path, partition_by=["kind"])
    return read_dictionary(counts.sparkSession, path)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """A written dictionary of all kinds; one without ids has no files to tell its columns."""
    return spark.read.schema(DICTIONARY_COLUMNS).parquet(path)


def build_dictionary(listens: DataFrame, id_col: str, code_col: str, path: str) -> DataFrame:
    """Write and return ``(id_col, code_col, listens, plays)`` for every distinct id.

    ``listens`` counts rows (copies included); ``plays`` sums ``listen_count``.
    """
    counts = listens.groupBy(id_col).agg(F.count(F.lit(1)).alias("listens"),
                                         F.sum("listen_count").alias("plays"))
    return rank_counts(counts, id_col, code_col, path)


def fit_catalogue_dictionary(catalogue: DataFrame, path: str) -> DataFrame:
    """Codes fitted on catalogue song ids alone, ranked by catalogue rows."""
    counts = catalogue.groupBy("song_id").agg(F.count(F.lit(1)).alias("entries"))
    ranked = ordered_values(counts, [F.desc("entries"), F.asc("song_id")], "_position",
                            stage_path=f"{path}-staged", kind="row_number")
    table = ranked.select("song_id", (F.col("_position") - 1).cast("int").alias("newsongid"),
                          "entries")
    return materialize(table, path)


class Dictionaries:
    """The user and song dictionaries of one listens table, each built on first use.

    Both kinds are counted in one scan of the listens and ranked in one ordered
    pass, into one table partitioned by ``kind`` in ``folder``, when first needed.
    """

    def __init__(self, listens: DataFrame | None, folder: str,
                 users: DataFrame | None = None, songs: DataFrame | None = None):
        self._listens = listens
        self.folder = folder
        self._users = users
        self._songs = songs
        self._all: DataFrame | None = None

    @classmethod
    def build(cls, listens: DataFrame, folder: str) -> "Dictionaries":
        return cls(listens, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Dictionaries":
        """The dictionaries a previous build wrote to ``folder``."""
        loaded = cls(None, folder)
        loaded._all = read_dictionary(spark, f"{folder}/dictionary")
        return loaded

    def _coded(self, kind: str, id_col: str, code_col: str) -> DataFrame:
        if self._all is None:
            counts = id_counts(self._listens, f"{self.folder}/id_counts")
            self._all = rank_all_kinds(counts, f"{self.folder}/dictionary")
        # The filter on the partition column reads only this kind's files.
        return (self._all.where(F.col("kind") == kind)
                .select(F.col("id").alias(id_col), F.col("code").alias(code_col),
                        "listens", "plays"))

    @property
    def users(self) -> DataFrame:
        """``user_id, newuserid, listens, plays``."""
        if self._users is None:
            self._users = self._coded("user", "user_id", "newuserid")
        return self._users

    @property
    def songs(self) -> DataFrame:
        """``song_id, newsongid, listens, plays``."""
        if self._songs is None:
            self._songs = self._coded("song", "song_id", "newsongid")
        return self._songs

    def covering(self) -> DataFrame:
        """A dictionary whose sums cover every listen: one already built, else the songs'."""
        if self._songs is None and self._users is not None:
            return self._users
        return self.songs

    def encode(self, listens: DataFrame) -> DataFrame:
        """The listens the dictionaries were built from, with ``newuserid`` and ``newsongid`` attached."""
        if fits_broadcast(self.users) and fits_broadcast(self.songs):
            return self._encode_by_text(listens)
        return self._encode_by_hash(listens, ["user_id"], ["song_id"])

    def codes(self, listens: DataFrame) -> DataFrame:
        """``tid, newuserid, newsongid, listen_count`` of every listen the dictionaries were built from."""
        return self._encode_by_hash(listens, [], []).select("tid", "newuserid", "newsongid", "listen_count")

    def _encode_by_text(self, listens: DataFrame) -> DataFrame:
        with_users = join_dimension(listens, self.users.select("user_id", "newuserid"), on="user_id")
        return join_dimension(with_users, self.songs.select("song_id", "newsongid"), on="song_id")

    def _encode_by_hash(self, listens: DataFrame, user_text: list[str], song_text: list[str]) -> DataFrame:
        """Coded listens whose text ids, where wanted, come back from the dictionaries.

        Ids travel to the joins as hashes, much narrower than text.  As every id is in its
        dictionary, equal hashes mean equal ids, unless two ids of one kind share a hash: then
        the listens are joined by text.  Users come last, so that a user's listens are stored together.
        """
        users = self.users.select("*", id_hash("user_id").alias("_user"))
        songs = self.songs.select("*", id_hash("song_id").alias("_song"))
        if not all(table.groupBy(key).agg(F.count(F.lit(1)).alias("ids")).where("ids > 1").isEmpty()
                   for table, key in ((users, "_user"), (songs, "_song"))):
            return self._encode_by_text(listens)
        hashed = listens.withColumns({"_user": id_hash("user_id"), "_song": id_hash("song_id")})
        # Where codes are broadcast, listens do not travel and keep the text they have.
        if fits_broadcast(songs.select("_song", "newsongid")):
            hashed, song_text = hashed if song_text else hashed.drop("song_id"), []
        else:
            hashed = hashed.drop("song_id")
        if fits_broadcast(users.select("_user", "newuserid")):
            hashed, user_text = hashed if user_text else hashed.drop("user_id"), []
        else:
            hashed = hashed.drop("user_id")
        with_songs = join_codes(hashed, songs.drop("plays"), "_song", "newsongid", *song_text)
        return join_codes(with_songs, users.drop("plays"), "_user", "newuserid", *user_text)

    def encode_catalogue(self, catalogue: DataFrame) -> DataFrame:
        """Catalogue rows with the shared song code, null for songs never listened to."""
        return join_dimension(catalogue, self.songs.select("song_id", "newsongid"),
                              on="song_id", how="left")
