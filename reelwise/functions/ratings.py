"""Rating validity rules shared by every job that reads star ratings.

A usable rating is a half star between 0.5 and 5.0 inclusive; the
movie it rates must be known (non-null id). Everything else is quarantined
with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0


def on_half_star_grid(rating: Column) -> Column:
    """True when ``rating`` is one of 0.5, 1.0, ..., 5.0 (NaN and null fail)."""
    return (
        rating.isNotNull()
        & ~F.isnan(rating)
        & (rating >= MIN_RATING)
        & (rating <= MAX_RATING)
        & ((rating * 2) % 1.0 == 0.0)
    )


def is_valid_rating(movie_id: Column, rating: Column) -> Column:
    return movie_id.isNotNull() & on_half_star_grid(rating)


def reject_reason(movie_id: Column, rating: Column) -> Column:
    """First failing rule, or null for a valid row."""
    return (
        F.when(movie_id.isNull(), F.lit("null_movie"))
        .when(rating.isNull(), F.lit("null_rating"))
        .when(F.isnan(rating), F.lit("nan_rating"))
        .when((rating < MIN_RATING) | (rating > MAX_RATING), F.lit("out_of_range"))
        .when((rating * 2) % 1.0 != 0.0, F.lit("off_grid"))
    )


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows of a ratings table that pass validation; repeats are kept."""
    return ratings.where(is_valid_rating(F.col("movie_id"), F.col("rating")))


def newest_first_key(*tail: Column) -> Column:
    """Ordering key where a null ``rated_at`` is older than any time.

    ``max`` over this struct picks the newest row; ``tail`` breaks ties.
    Used as a plain aggregate so it partially aggregates before the shuffle.
    """
    ts = F.col("rated_at")
    return F.struct(ts.isNotNull().alias("has_ts"), ts.alias("ts"), *tail)
