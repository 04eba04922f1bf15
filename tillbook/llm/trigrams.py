"""Trigram indexing of documents and conversion of regular expressions to Boolean trigram queries.

Every text that matches a pattern satisfies the pattern's query (see Cox, 2012), so the regex only needs to run
on documents whose postings satisfy it. Trigrams are lower-cased, so one index supports patterns in any case.
Building and querying the index use only Spark's built-in functions.
"""

from __future__ import annotations

import operator
import re
import warnings
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import text_or_empty

# A subpattern that matches more strings than this is treated as matching an unknown set of strings.
_MAX_ALTERNATIVES = 32


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over trigrams: the AND of ``terms`` if ``needs_all`` is set, otherwise their OR."""

    needs_all: bool
    terms: frozenset[str | TrigramQuery]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds_for(self, trigrams: Column) -> Column:
        """Return a predicate that tests whether an array of trigrams satisfies the query."""
        conditions = (
            (
                F.array_contains(trigrams, term)
                if isinstance(term, str)
                else term.holds_for(trigrams)
            )
            for term in self.terms
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            conditions,
            F.lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the trigram query for a Java regex, or return :data:`MATCH_ALL` if no required trigram is found.

    The pattern is parsed with Python's regex parser, so Java-only syntax also falls back to :data:`MATCH_ALL`.
    """
    if "&&" in pattern or re.search(r"\[[^\]]*\[|\\0|\(\?[a-z]*x", pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore"):
            return _analyse_sequence(syntax.parse(pattern, re.ASCII)).query
    except (re.error, ValueError):
        return MATCH_ALL


def build_trigram_postings(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build the inverted index: one (``trigram``, ``doc_id``) row per distinct trigram in each document's full text.

    If ``vocabulary`` is given, only those trigrams are indexed, which is enough for a single scan.
    Rows are sorted by trigram within each partition, so queries on a stored index can skip irrelevant data.
    """
    # Make the column non-nullable, or the optimizer would lower-case each text again for a null check.
    texts = docs.select(
        "doc_id", F.coalesce(F.lower(text_or_empty()), F.lit("")).alias("text")
    )
    if vocabulary is None:
        distinct_trigrams = F.array_distinct(
            F.regexp_extract_all("text", F.lit("(?s)(?=(...))"), 1)
        )
        postings = texts.withColumn("trigram", F.explode(distinct_trigrams))
    else:
        # A substring search per trigram stops at the first match, so it is faster than a regex tried at every position.
        vocabulary_trigram = F.explode(
            F.lit(sorted(set(vocabulary))).cast("array<string>")
        )
        postings = texts.withColumn("trigram", vocabulary_trigram).filter(
            F.contains("text", "trigram")
        )
    return postings.select("trigram", "doc_id").sortWithinPartitions("trigram")


def find_candidates(postings: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return each ``doc_id`` whose postings satisfy at least one query, with one flag per query in ``satisfies``."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    # Grouping by document intersects all posting lists in one shuffle and avoids skew from frequent trigrams.
    by_document = postings.filter(F.col("trigram").isin(query_trigrams)).groupBy(
        "doc_id"
    )
    doc_trigrams = by_document.agg(F.collect_set("trigram").alias("trigrams"))
    flags = F.array(*(query.holds_for(F.col("trigrams")) for query in queries)).cast(
        "array<boolean>"
    )
    return doc_trigrams.select("doc_id", flags.alias("satisfies")).filter(
        F.array_contains("satisfies", True)
    )


@dataclass(frozen=True)
class _RegexInfo:
    """Analysis result for a subpattern: its query and, if small enough, the exact set of ``strings`` it matches."""

    query: TrigramQuery
    strings: frozenset[str] | None = None

    @classmethod
    def exactly(cls, strings: Iterable[str]) -> _RegexInfo:
        strings = frozenset(strings)
        query = _any_of(
            _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
        )
        return cls(query, strings if len(strings) <= _MAX_ALTERNATIVES else None)


_UNKNOWN = _RegexInfo(MATCH_ALL)


def _all_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    flattened = (
        term.terms if isinstance(term, TrigramQuery) and term.needs_all else {term}
        for term in terms
    )
    return TrigramQuery(True, frozenset().union(*flattened))


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else TrigramQuery(False, alternatives)
    )


def _analyse_sequence(items: Iterable[tuple]) -> _RegexInfo:
    return _analyse_concatenation(_analyse_item(*item) for item in items)


def _analyse_concatenation(subpatterns: Iterable[_RegexInfo]) -> _RegexInfo:
    """Concatenate adjacent subpatterns into runs of exact strings, and require the trigrams of every run."""
    required, run = [], {""}
    for subpattern in subpatterns:
        if subpattern.strings is None:
            required += [_RegexInfo.exactly(run).query, subpattern.query]
            run = {""}
        elif len(run) * len(subpattern.strings) > _MAX_ALTERNATIVES:
            required.append(_RegexInfo.exactly(run).query)
            run = subpattern.strings
        else:
            run = {prefix + suffix for prefix in run for suffix in subpattern.strings}
    last_run = _RegexInfo.exactly(run)
    return _RegexInfo(_all_of([*required, last_run.query])) if required else last_run


def _analyse_item(opcode, argument) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyse_character_class([argument])
        case syntax.IN if all(
            member_op is syntax.LITERAL or member_op is syntax.RANGE
            for member_op, _ in argument
        ):
            ranges = (
                value if member_op is syntax.RANGE else (value, value)
                for member_op, value in argument
            )
            return _analyse_character_class(
                [code for first, last in ranges for code in range(first, last + 1)]
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _RegexInfo.exactly([""])
        case syntax.SUBPATTERN:
            return _analyse_sequence(argument[-1])
        case syntax.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in argument[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _analyse_repetition(_analyse_sequence(argument[2]), *argument[:2])
    return _UNKNOWN


def _analyse_character_class(code_points: Sequence[int]) -> _RegexInfo:
    # Outside printable ASCII, lower-casing can be context-dependent, and Java treats some escapes as character classes.
    return (
        _RegexInfo.exactly(chr(code).lower() for code in code_points)
        if all(32 <= code < 127 for code in code_points)
        else _UNKNOWN
    )


def _analyse_alternation(branches: Sequence[_RegexInfo]) -> _RegexInfo:
    if all(branch.strings is not None for branch in branches):
        return _RegexInfo.exactly(
            text for branch in branches for text in branch.strings
        )
    return _RegexInfo(_any_of(branch.query for branch in branches))


def _analyse_repetition(
    subpattern: _RegexInfo, min_repeats: int, max_repeats: int
) -> _RegexInfo:
    if (min_repeats, max_repeats) == (0, 1):
        return _analyse_alternation([subpattern, _RegexInfo.exactly([""])])
    # Repetitions beyond the third add no new trigrams.
    copies = [subpattern] * min(min_repeats, 3)
    return _analyse_concatenation(
        copies if len(copies) == max_repeats else [*copies, _UNKNOWN, *copies]
    )
