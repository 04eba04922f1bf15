"""A membership filter that prefilters documents by candidate id to avoid shuffling their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tillbook.operators import sieve
from tillbook.operators.sieve import MAX_PAGES, may_hold

__all__ = ["MAX_PAGES", "Sieve", "may_hold"]


class Sieve(sieve.Sieve):
    """A filter capped by default at this module's ``MAX_PAGES``, which can be set independently of the payment jobs."""

    @classmethod
    def of(
        cls,
        members: DataFrame,
        key: str,
        tag: Column | int = 0,
        max_pages: int | None = None,
    ) -> Sieve:
        return super().of(members, key, tag, max_pages or MAX_PAGES)
