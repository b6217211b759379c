"""Ranking candidate songs per user.

Scores are compared after rounding to 6 decimals, so floating-point noise never
splits a tie.  ``rank`` is 1 plus the number of the user's candidates scoring
strictly higher (ties share a rank and leave gaps).

* Top-k forms (``rank <= k``, ``position <= n``) use a window with a rank
  filter, which Spark plans as a partial ``WindowGroupLimit`` before the
  shuffle: each task keeps only its local top rows per user, so a user with a
  huge candidate list never reaches one task whole.
* The full ranking uses the range-partitioned
  :func:`encore.operators.ordering.ordered_values`, which splits a heavy user
  over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from encore.operators.ordering import ordered_values

SCORE_DECIMALS = 6


def rounded(score: str) -> F.Column:
    """The score rounded to the decimals ranks compare."""
    return F.round(F.col(score), SCORE_DECIMALS)


def rank_per_user(candidates: DataFrame, score: str, stage_path: str,
                  user: str = "newuserid") -> DataFrame:
    """Every candidate with its ``rank`` within its user (descending rounded score)."""
    keyed = candidates.withColumn("_rounded", rounded(score))
    ranked = ordered_values(keyed, [F.desc("_rounded")], "rank", stage_path,
                            group=[user], kind="rank")
    return ranked.drop("_rounded").withColumn("rank", F.col("rank").cast("int"))


def top_ranked_per_user(candidates: DataFrame, score: str, k: int = 3,
                        user: str = "newuserid") -> DataFrame:
    """Candidates with ``rank <= k``; ties can keep more than ``k`` rows per user."""
    w = Window.partitionBy(user).orderBy(rounded(score).desc())
    return (candidates.withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))


def top_n_per_user(candidates: DataFrame, score: str, n: int = 10, user: str = "newuserid",
                   item: str = "newsongid") -> DataFrame:
    """Each user's best ``n`` candidates in a total order (score desc, then item asc)."""
    w = Window.partitionBy(user).orderBy(rounded(score).desc(), F.col(item).asc())
    return (candidates.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= n)
            .withColumn("position", F.col("position").cast("int")))


def for_user(rows: DataFrame, user_code: int, user: str = "newuserid") -> DataFrame:
    """The rows of one user; the equality filter reaches the scan of stored tables."""
    return rows.where(F.col(user) == F.lit(user_code))


def top_n_for_user(candidates: DataFrame, user_code: int, score: str, n: int = 10,
                   user: str = "newuserid", item: str = "newsongid") -> DataFrame:
    """One user's best ``n`` candidates with their ``position`` (1 to ``n``).

    The filter on the user is pushed to the scan; ``limit`` after the sort is a
    bounded top-k (``TakeOrderedAndProject``).
    """
    rows = (for_user(candidates, user_code, user)
            .orderBy(rounded(score).desc(), F.col(item).asc())
            .limit(n))
    w = Window.orderBy(rounded(score).desc(), F.col(item).asc())
    # At most n rows remain, so the unpartitioned window is bounded by n.
    return rows.withColumn("position", F.row_number().over(w).cast("int"))
