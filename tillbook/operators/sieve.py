"""A bounded-size Bloom filter for any number of keys, using only Spark's built-in functions.

Joining wide rows to a table that is too large to broadcast shuffles all the rows. A :class:`Sieve` is broadcast
to pre-filter them instead. It has no false negatives but some false positives, so an exact check must follow it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.columns import unique_column_name
from tillbook.runtime.staging import release_staged, stage, stage_and_count

# The size of the bitmaps built by Spark's ``bitmap_construct_agg``.
_PAGE_BITS = 2**15
# The false positive rate is about 1 / _BITS_PER_KEY, and rises once the pages reach their 32 MiB limit.
_BITS_PER_KEY = 64
MAX_PAGES = 2**13


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter: a key's hash selects one of the ``pages``, where each of its tags sets one bit."""

    pages: DataFrame
    page_count: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, tag: Column | int = 0, max_pages: int = MAX_PAGES
    ) -> Sieve:
        """Build a filter from each row's ``key`` and integer ``tag``. Null is treated as a regular key."""
        hashed = df.select(
            F.xxhash64(key).alias("hash"), _bit_position(key, tag).alias("bit")
        )
        entries, entry_count = stage_and_count(hashed, "entries")
        page_count = min(entry_count * _BITS_PER_KEY // _PAGE_BITS + 1, max_pages)
        # Shuffle before aggregating: a task's entries are far smaller than its partial bitmaps would be.
        by_page = entries.select(
            F.pmod("hash", F.lit(page_count)).alias("page"), "bit"
        ).repartition("page")
        pages = stage(
            by_page.groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")),
            "sieve",
        )
        release_staged(entries)
        return cls(pages, page_count)

    def with_page(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add each row's bitmap page for :func:`may_hold`, without a shuffle. The key type must match the filter's."""
        index_col = unique_column_name(df.withColumn(output_col, F.lit(None)), "page")
        join_condition = F.pmod(F.xxhash64(key), F.lit(self.page_count)) == F.col(
            index_col
        )
        return df.join(
            F.broadcast(self.pages.toDF(index_col, output_col)), join_condition, "left"
        ).drop(index_col)

    def passing(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` may be in the filter, which must have been built without tags."""
        page_col = unique_column_name(df, "bits")
        return (
            self.with_page(df, key, page_col)
            .filter(may_hold(page_col, key))
            .drop(page_col)
        )

    def held_back(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is definitely not in the filter, the complement of :meth:`passing`."""
        page_col = unique_column_name(df, "bits")
        return (
            self.with_page(df, key, page_col)
            .filter(~may_hold(page_col, key))
            .drop(page_col)
        )


def may_hold(page_col: str, key: str, tag: int = 0) -> Column:
    """Test whether the filter might contain ``key`` with ``tag``. False means it definitely does not."""
    bit = _bit_position(key, tag).cast("int")
    byte = F.conv(
        F.hex(F.substring(page_col, F.shiftright(bit, 3) + 1, 1)), 16, 10
    ).cast("int")
    return F.bit_get(byte, bit % 8).eqNullSafe(1)


def _bit_position(key: str, tag: Column | int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(tag).cast("int")), F.lit(_PAGE_BITS))
