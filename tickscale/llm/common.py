"""Helpers shared by the corpus operators: stored tables, word splitting and remembered pieces of text."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscale.session import job_dir, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps start from the files, so a lost executor costs a re-read and
    not a recomputation, and joins on the result know its real size.
    """
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text"):
    """The UTF-8 bytes of a text column, for Arrow functions that work on bytes."""
    return F.col(column).cast("binary")


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space (0x20, 0x09-0x0D), unchanged; none for a null text."""
    return text.split() if text else []


# Both kinds of tokenizer used here begin a token at a single space before a word.
_PIECE = re.compile(r"(?<=[^ ])(?= \S)")
_WIDE_SPACE = re.compile(r" (?:\s|$)|^ ")


def text_pieces(text: str) -> list[str]:
    """``text`` cut where its tokenization always has a boundary: words with the space before them, as a rule."""
    if _WIDE_SPACE.search(text):
        return _PIECE.split(text)
    first, *words = text.split(" ")
    return [first, *map(" ".__add__, words)]


class PieceCache(dict):
    """What ``make`` gives for each piece asked for. Short pieces are remembered, at most ``MOST_PIECES`` after ``trim``."""

    MOST_PIECES, MOST_CHARS = 500_000, 48

    def __init__(self, make: Callable[[str], object]):
        super().__init__()
        self.make = make

    def __missing__(self, piece: str) -> object:
        made = self.make(piece)
        if len(piece) <= self.MOST_CHARS:
            self[piece] = made
        return made

    def trim(self) -> None:
        if len(self) > self.MOST_PIECES:
            self.clear()
