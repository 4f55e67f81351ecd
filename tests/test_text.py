import random

import pytest

from quarry.functions.words import words


def java_split(line: str) -> list[str]:
    """Splitting at single spaces and dropping trailing empty pieces."""
    parts = line.split(" ")
    if line == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_words_follow_the_split_rule(spark):
    lines = ["", "   ", " a  b ", "a b", "\ta", "word.", "x  ", "  y", "é ü", "a\r", "emoji 😀 ok"]
    got = [r[0] for r in spark.createDataFrame([(l,) for l in lines], "line string").select(words("line")).collect()]
    assert got == [java_split(l) for l in lines]


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "doc string, line_no bigint, line string")


def brute_balanced(lines: list[str]) -> bool:
    depth = 0
    for ch in "".join(lines):
        if ch in "()":
            depth += 1 if ch == "(" else -1
            if depth < 0:
                return False
    return depth == 0
