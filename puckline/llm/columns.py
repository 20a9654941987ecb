"""Column expressions shared by the operators that use SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often, or however
    deep inside other array functions, ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def quoted(name: str) -> str:
    """A column's name as SQL takes it, whatever signs it has."""
    return "`" + name.replace("`", "``") + "`"


def words(text: Column, separator: str = r"[\x09-\x0D ]+") -> Column:
    """The words of a text; null for a null text."""
    return F.array_remove(F.split(text, separator), "")


def gram(all_words: Column, first: Column, at: Column, length: int) -> Column:
    """A hash of the ``length`` words from ``at``, whose first is ``first``."""
    return F.xxhash64(first, *[F.get(all_words, at + j) for j in range(1, length)])
