"""Blocked Bloom filters as small tables, built and asked with DataFrame operations.

A key belongs to one block, a row of one 64-bit word, and sets a few bits there.  Asking for a
key is a join on the block number.  The table has at most as many rows as it has blocks, whatever
the number of keys, so it can be broadcast; with many more keys than blocks it lets more pass,
and the exact join behind it has more to do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 5
MOST_BLOCKS = 1 << 17


def block_of(key: Column, blocks: int = MOST_BLOCKS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def bits_of(key: Column) -> Column:
    """A word with up to BITS_PER_KEY bits set, chosen by the key."""
    word = F.lit(0).cast("long")
    for n in range(BITS_PER_KEY):
        at = F.pmod(F.shiftright(F.xxhash64(F.lit("bits"), key), 6 * n), F.lit(64)).cast("int")
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))
    return word


def build(listed: DataFrame, key: str, blocks: int = MOST_BLOCKS) -> DataFrame:
    """The filter (block, word) of a column's values."""
    return listed.groupBy(block_of(F.col(key), blocks).alias("block")).agg(F.bit_or(bits_of(F.col(key))).alias("word"))


def possible(rows: DataFrame, key: str, bloom: DataFrame) -> DataFrame:
    """The rows whose key may be listed: all that are, and few others."""
    bits = bits_of(F.col(key))
    return (rows.join(F.broadcast(bloom), block_of(F.col(key)) == F.col("block"))
            .where(F.col("word").bitwiseAND(bits) == bits).select(*rows.columns))
