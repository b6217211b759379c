"""Reports over scored candidate pairs: blends, ranks, top lists and catalogue views.

A *candidates* table has one row per ``(newuserid, newsongid)`` with a model
score ``predictions``.  In production it comes from the model's top-k lists
(:func:`encore.plans.recommend.blended_candidates`); any scorer can supply it.
Baselines come from all listens of the :class:`ListenContext`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from encore.operators import catalogue as cat
from encore.operators import ranking
from encore.operators.blend import blend, with_global_baseline
from encore.plans.context import ListenContext

SCORE = "FinalPredictions2"


def with_baseline(ctx: ListenContext, candidates: DataFrame) -> DataFrame:
    """Candidates with song mean, user mean and global baseline attached."""
    return with_global_baseline(candidates, ctx.song_means, ctx.user_means, ctx.mu)


def global_baseline(ctx: ListenContext, candidates: DataFrame) -> DataFrame:
    """Candidates with ``GlobalBaseline = songavg + useravg - mu``."""
    return with_baseline(ctx, candidates).select("newuserid", "newsongid", "predictions",
                                                 "GlobalBaseline")


def blended(ctx: ListenContext, candidates: DataFrame) -> DataFrame:
    """Candidates with the baseline and both blends."""
    return blend(with_baseline(ctx, candidates), "predictions")


def blend_candidates(ctx: ListenContext, candidates: DataFrame) -> DataFrame:
    """Candidates with ``FinalPredictions1`` and ``FinalPredictions2``."""
    return blended(ctx, candidates).select("newuserid", "newsongid", "FinalPredictions1", SCORE)


def rank_per_user(ctx: ListenContext, candidates: DataFrame) -> DataFrame:
    """Every candidate with its rank within its user (ties share a rank)."""
    scored = blended(ctx, candidates).select("newuserid", "newsongid", SCORE)
    ranked = ranking.rank_per_user(scored, SCORE, stage_path=f"{ctx.folder}/ranked_staged")
    return ranked.select("newuserid", "newsongid", SCORE, "rank")


def top_ranked_per_user(ctx: ListenContext, candidates: DataFrame, k: int = 3) -> DataFrame:
    """Candidates ranked ``k`` or better within their user; ties kept."""
    scored = blended(ctx, candidates).select("newuserid", "newsongid", SCORE)
    return ranking.top_ranked_per_user(scored, SCORE, k).select("newuserid", "newsongid",
                                                                SCORE, "rank")


def top_n_per_user(ctx: ListenContext, candidates: DataFrame, n: int = 10) -> DataFrame:
    """Each user's best ``n`` candidates in a total order, with their position."""
    scored = blended(ctx, candidates).select("newuserid", "newsongid", SCORE)
    return ranking.top_n_per_user(scored, SCORE, n).select("newuserid", "position",
                                                           "newsongid", SCORE)


def top_n_for_user(ctx: ListenContext, candidates: DataFrame, user_code: int = 0,
                   n: int = 10) -> DataFrame:
    """One user's best ``n`` candidates, with their position."""
    scored = blended(ctx, candidates).select("newuserid", "newsongid", SCORE)
    return ranking.top_n_for_user(scored, user_code, SCORE, n).select("position", "newsongid",
                                                                      SCORE)


def recommended_codes(ctx: ListenContext, candidates: DataFrame, k: int = 3) -> DataFrame:
    """``newsongid`` and ``users``: how many users have the song ranked ``k`` or better."""
    top = top_ranked_per_user(ctx, candidates, k)
    return top.groupBy("newsongid").agg(F.count(F.lit(1)).alias("users"))


def distinct_recommended_songs(ctx: ListenContext, candidates: DataFrame, k: int = 3) -> DataFrame:
    """Songs ranked ``k`` or better by some user, with how many users."""
    return recommended_codes(ctx, candidates, k)


def recommended_song_details(ctx: ListenContext, candidates: DataFrame, k: int = 3) -> DataFrame:
    """Catalogue entries of every song some user has ranked ``k`` or better."""
    coded_catalogue = ctx.dictionaries.encode_catalogue(ctx.table("song_catalogue"))
    return cat.song_details(recommended_codes(ctx, candidates, k), coded_catalogue)


def outer_join_catalogue(ctx: ListenContext, candidates: DataFrame) -> DataFrame:
    """Blended candidates and catalogue entries on song code, unmatched rows of both kept."""
    coded_catalogue = ctx.dictionaries.encode_catalogue(ctx.table("song_catalogue"))
    return cat.outer_join_catalogue(blended(ctx, candidates), coded_catalogue)


def top3_with_titles(ctx: ListenContext, candidates: DataFrame, k: int = 3) -> DataFrame:
    """Top-ranked candidates with title and artist of the song's first catalogue entry."""
    top = top_ranked_per_user(ctx, candidates, k)
    titles = cat.coded_first_entries(ctx.table("song_catalogue"), ctx.dictionaries.songs,
                                     ["title", "artist_name"])
    return (top.join(titles.select("newsongid", "title", "artist_name"), "newsongid", "left")
            .select("newuserid", "newsongid", "rank", "title", "artist_name"))
