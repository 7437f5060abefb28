"""Semi-join or anti-join a corpus with a lookup table while shuffling little document text.

A small table is broadcast. For a large one, a size-bounded Bloom filter is broadcast instead, and
only the rows that pass it are shuffled for an exact join. Both strategies give the same result.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substr,
    xxhash64,
)

from slotledger.llm import tables
from slotledger.sources.scratch import Keep, materialize

# All bits for a key are in one page, which matches Spark's native bitmap size.
_PAGE_BITS = 32_768
_PROBES = 3
_BITS_PER_KEY = 12
# Cap the broadcast at 256 MB. With fewer bits per key, more false positives are shuffled.
MAX_PAGES = 65_536
# Below this, over half of all rows would pass, so the filter would not be worth its cost.
_LEAST_BITS_PER_KEY = 2


def _bloom_bit_positions(key: Column) -> list[Column]:
    return [pmod(xxhash64(key, lit(probe)), _PAGE_BITS) for probe in range(_PROBES)]


def _is_set(bitmap: Column, bit: Column) -> Column:
    byte = substr(bitmap, shiftright(bit, 3).cast("int") + 1, lit(1))
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1


class LookupTable:
    """A narrow lookup table, materialized with ``persist`` and joined to documents on ``key``.

    The join key must have the same type on both sides. Null keys never match.
    """

    def __init__(self, table: DataFrame, key: str, persist: Keep = materialize) -> None:
        self.table = persist(table)
        self._key = key
        self._bitmaps = None
        row_count = self.table.count()
        self._pages = min(math.ceil(row_count * _BITS_PER_KEY / _PAGE_BITS), MAX_PAGES)
        if row_count <= tables.BROADCAST_ROWS:
            self.table = broadcast(self.table)
        elif row_count * _LEAST_BITS_PER_KEY <= self._pages * _PAGE_BITS:
            self._bitmaps = broadcast(persist(self._bloom_filter()))

    def listed(self, rows: DataFrame, how: str = "left_semi") -> DataFrame:
        """Return rows whose key is in the table. An ``inner`` join adds the table's columns."""
        if self._bitmaps is not None:
            rows = self._sifted(rows, "left_semi")
        return rows.join(self.table, self._key, how)

    def unlisted(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is not in the table. Scans ``rows`` twice with a Bloom filter."""
        if self._bitmaps is None:
            return rows.join(self.table, self._key, "left_anti")
        false_positives = self._sifted(rows, "left_semi").join(
            self.table, self._key, "left_anti"
        )
        return false_positives.unionByName(self._sifted(rows, "left_anti"))

    def _page(self, key: Column) -> Column:
        return pmod(xxhash64(key), self._pages)

    def _bloom_filter(self) -> DataFrame:
        key = col(self._key)
        keys = self.table.select(key).distinct()
        bits = keys.select(
            self._page(key).alias("page"),
            array(_bloom_bit_positions(key)).alias("bits"),
        )
        # Repartition before aggregating so tasks don't each build a nearly empty copy of every page.
        partitioned_bits = bits.repartition("page").select(
            "page", explode("bits").alias("bit")
        )
        return partitioned_bits.groupBy("page").agg(
            bitmap_construct_agg("bit").alias("bitmap")
        )

    def _sifted(self, rows: DataFrame, how: str) -> DataFrame:
        if rows.schema[self._key].dataType != self.table.schema[self._key].dataType:
            raise TypeError(f"{self._key} must have the same type as in the listing")
        key, bitmaps = rows[self._key], self._bitmaps
        probes = (_is_set(bitmaps["bitmap"], bit) for bit in _bloom_bit_positions(key))
        return rows.join(
            bitmaps, reduce(and_, probes, self._page(key) == bitmaps["page"]), how
        )
