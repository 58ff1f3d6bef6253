"""Find texts within two edits of each other, without comparing all pairs.

Two texts at distance 2 become equal if up to two characters are deleted from
each.  So both sides list what such deletions leave, and texts that share an
entry are candidates.  A long text has too many deletions; it is cut into three
pieces instead, one of which no two edits can touch.  Both ways find every pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
# Texts up to this length list deletions, about 1,200 of them; longer ones, and those almost as long, list pieces.
SHORT = 48
_BIG = 1 << 30


def _deletions(text: Column) -> Column:
    """All texts that deleting one or two characters leaves, and the text itself."""

    def without_one(t: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(t), F.lit(1))), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.lit(_BIG))))

    one = without_one(text)
    return F.array_distinct(F.concat(F.array(text), one, F.flatten(F.transform(one, without_one))))


def _hashed(texts: Column) -> Column:
    return F.transform(texts, lambda t: F.xxhash64(t))


def _piece(text: Column, length: Column, i: int, shift: int | Column = 0) -> Column:
    """The i-th third of a text of ``length`` characters, read ``shift`` characters further on."""
    start, stop = F.floor(length * i / 3).cast("int"), F.floor(length * (i + 1) / 3).cast("int")
    return F.xxhash64(F.lit(i), length, F.substring(text, start + 1 + shift, stop - start))


def keys(text: Column, asks: bool) -> Column:
    """Hashes that a text shares with every text within two edits, if one side ``asks`` and the other doesn't."""
    n = F.char_length(text)
    if asks:
        pieces = F.array(*[_piece(text, n, i) for i in range(3)])
    else:
        around = range(-EDITS, EDITS + 1)
        pieces = F.array(*[_piece(text, n + d, i, shift) for d in around for i in range(3) for shift in around])
    none = F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(F.when(n <= SHORT + EDITS, _hashed(_deletions(text))).otherwise(none), F.when(n > SHORT - EDITS, pieces).otherwise(none)))


def near_pairs(asked: DataFrame, known: DataFrame) -> DataFrame:
    """(text, near, distance): pairs of ``asked.text`` and ``known.near`` at most two edits apart.

    Edits insert, delete or replace one character.  Each pair comes once.
    """
    a = asked.select("text", F.explode(keys(F.col("text"), True)).alias("key"))
    b = known.select("near", F.explode(keys(F.col("near"), False)).alias("key"))
    pairs = a.join(b, "key").select("text", "near").distinct()
    return pairs.withColumn("distance", F.levenshtein("text", "near", EDITS)).filter("distance >= 0")
