"""Per-id boolean flag columns, added without shuffling the rows that have the most common flag values."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.sieve import Sieve
from tillbook.runtime.staging import stage

_ID = "transaction_id"


@dataclass(frozen=True)
class IdFlags:
    """Default flags (``usual``), per-id overrides (``unusual``) and a Bloom filter of override ids (``sieve``)."""

    usual: Mapping[str, Column]
    unusual: DataFrame
    sieve: Sieve

    @classmethod
    def of(
        cls, ids: DataFrame, flags: Collection[str], set_apart: str = "false"
    ) -> IdFlags:
        """Build from ``ids``, which has one row of ``flags`` for every id to be looked up. A null id has no flag set.

        Ids matching the SQL condition ``set_apart`` are treated as overrides regardless of their flags.
        """
        ids = stage(ids, "marked-ids", compact=True)
        most_common = ids.groupBy(*flags).count().orderBy(F.desc("count")).first()
        default = {
            flag: F.lit(most_common is not None and most_common[flag]) for flag in flags
        }
        overrides = ids.filter(
            F.expr(set_apart) | (F.array(*default) != F.array(*default.values()))
        ).select(_ID, *flags)
        return cls(default, overrides, Sieve.of(overrides, _ID))

    def settled(self, df: DataFrame) -> DataFrame:
        """Return the rows that definitely have no override, with the default flags added."""
        return self.sieve.held_back(df, _ID).withColumns(self.usual)

    def doubtful(self, df: DataFrame) -> DataFrame:
        """Return the rows that may have an override, to be resolved by :meth:`look_up`."""
        return self.sieve.passing(df, _ID)

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add the flags by joining to the overrides, falling back to the defaults."""
        flags = {
            flag: F.isnotnull(_ID) & F.coalesce(flag, default)
            for flag, default in self.usual.items()
        }
        return df.drop(*flags).join(self.unusual, _ID, "left").withColumns(flags)
