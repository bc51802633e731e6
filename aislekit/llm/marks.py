"""Rows that a small table may concern, told from all others without a shuffle.

To change or drop a few documents, only these should be joined with what was
found about them.  The keys of the found rows set bits in a bitmap of fixed
size; documents whose bit isn't set pass as they are.  A set bit proves
nothing, so the others still need the join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit.llm.stored import stored

#: Bits of the bitmap: 8 MB, whatever the number of keys.
SLOTS = 1 << 26


def _slot(key: Column) -> Column:
    return key.bitwiseAND(F.lit(SLOTS - 1)) + 1


def divided(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` may be one of ``keys``, and the rows for which it isn't.

    Both tables have a column ``key`` of whole numbers; null is never marked."""
    marks = stored(keys.where("key is not null").groupBy(F.bitmap_bucket_number(_slot(F.col("key"))).alias("part"))
                    .agg(F.bitmap_construct_agg(F.bitmap_bit_position(_slot(F.col("key")))).alias("bits")), "marks")
    place = F.bitmap_bit_position(_slot(F.col("r.key")))
    byte = F.conv(F.hex(F.substring("m.bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    looked_up = rows.alias("r").join(F.broadcast(marks).alias("m"), F.bitmap_bucket_number(_slot(F.col("r.key"))) == F.col("m.part"), "left")
    return looked_up.where(is_set).select("r.*"), looked_up.where(~is_set).select("r.*")
