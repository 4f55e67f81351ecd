"""Word splitting with the corpus jobs' rules.

A line of only spaces has no words.  Any other line, with trailing spaces
removed, is split at every single space: leading or double spaces give empty
words and an empty line gives one empty word.  Tabs, punctuation and case stay
inside words.  This is the behaviour of splitting on one space while dropping
trailing empty pieces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(line: str | Column) -> Column:
    """Array of the line's words (see module doc)."""
    c = F.col(line) if isinstance(line, str) else line
    stripped = F.rtrim(c)
    return F.when((c != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(stripped, " ")
    )


def n_words(line: str | Column) -> Column:
    """Number of words of the line, without building the array twice."""
    return F.size(words(line))
