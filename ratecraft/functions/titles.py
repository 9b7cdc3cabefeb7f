"""Title and genre parsing: release year from the title, genre tokens and genre flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def release_year(title: Column | str) -> Column:
    """The four characters ending just before the title's last one, if all are ASCII digits.

    Titles normally end in " (YYYY)". No trimming is done, so a trailing space or a
    missing year gives null, as does a title shorter than five characters.
    """
    t = F.col(title) if isinstance(title, str) else title
    four = t.substr(F.length(t) - 4, F.lit(4))
    return F.when((F.length(t) >= 5) & four.rlike(r"\A[0-9]{4}\z"), four.cast("int"))


def review_lag(rated_at: Column | str, year: Column | str) -> Column:
    """Calendar year of the rating minus the release year; may be negative."""
    r = F.col(rated_at) if isinstance(rated_at, str) else rated_at
    y = F.col(year) if isinstance(year, str) else year
    return F.year(r) - y


def clean_review_lag(raw_lag: Column | str) -> Column:
    """A negative lag (rated before release) becomes null; the row itself is kept."""
    lag = F.col(raw_lag) if isinstance(raw_lag, str) else raw_lag
    return F.when(lag >= 0, lag)


def genre_tokens(genres: Column | str) -> Column:
    """Split a pipe-joined genre string into exact tokens (no trimming, case kept).

    The pipe is escaped because ``split`` takes a regular expression. An empty
    string gives one empty token; null gives null.
    """
    g = F.col(genres) if isinstance(genres, str) else genres
    return F.split(g, r"\|", -1)


def genre_flag(genres: Column | str, pattern: str) -> Column:
    """1 when ``genres`` contains ``pattern`` as a case-sensitive substring, else 0; null stays null."""
    g = F.col(genres) if isinstance(genres, str) else genres
    return g.contains(F.lit(pattern)).cast("int")
