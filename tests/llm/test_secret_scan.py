"""Tests for trigram queries and the secret scan against Python's regex matching. All credentials are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings, strategies
from tests.llm.support import documents
from tests.support import content, values
from tillbook.llm import queries
from tillbook.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    find_candidates,
    build_trigram_postings,
    build_trigram_query,
)

ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
SECRET_SAMPLES = [
    f'é👩 token = "{HEX}" and {ACCESS}, then PassWord:hunter22',
    "secret=short api_key='abcdef' APIKEY\":  x.y-z_1 passwd\t=abcdefg",
    "token=token: abcdefg",
    f"{ACCESS[:-1]} {HEX[:23]} {HEX[:24]}g{HEX.upper()} {ACCESS.lower()}",
    "ſecret=abcdefg toKen=abcdefg İ password=abcdefg",
    f"{HEX} " * 20_000,
    "filler " * 200_000 + ACCESS,
]


def reference_spans(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def satisfies(text: str, query: TrigramQuery | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        satisfies(text, term) for term in query.terms
    )


def regex_patterns() -> strategies.SearchStrategy[str]:
    atoms = strategies.sampled_from(
        ["a", "b", "C", "ab", "abC", "[ab]", "[^a]", "[a-c]", ".", r"\d"]
    )
    quantifiers = strategies.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,2}", "{0}"])
    return strategies.recursive(
        atoms,
        lambda inner: strategies.lists(inner, min_size=2, max_size=4).map("".join)
        | strategies.builds("({}|{})".format, inner, inner)
        | strategies.builds("(?:{}){}".format, inner, quantifiers),
        max_leaves=8,
    )


@given(strategies.data())
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_every_regex_match_satisfies_trigram_query(data):
    pattern = data.draw(regex_patterns())
    assert satisfies(
        data.draw(strategies.from_regex(pattern, fullmatch=True)),
        build_trigram_query(pattern),
    )


def test_query_requires_all_trigrams_of_one_alternative():
    query = build_trigram_query(r"(?i)(Token|api_?key)\s*=")
    assert [
        satisfies(text, query)
        for text in ("TOKEN", "apikey", "api_key", "toke key api")
    ] == [True] * 3 + [False]
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "ab|xyz", r"\p{L}abc", "[a-z&&[^b]]abc", "[a[b]]cd", "(?iu)sss"],
)
def test_pattern_without_known_required_trigrams_falls_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_postings_are_intersected_per_document(spark):
    docs_df = documents(
        spark, enumerate(["Tok\noken", "toke", "ken", "tokens token", None])
    )
    postings_df = build_trigram_postings(docs_df)
    query = build_trigram_query("token")
    assert values(postings_df.filter("doc_id = 0"), "trigram") == [
        "\nok",
        "k\no",
        "ken",
        "ok\n",
        "oke",
        "tok",
    ]
    expected_df = postings_df.filter("trigram IN ('tok', 'oke', 'ken')")
    assert content(build_trigram_postings(docs_df, query.trigrams())) == content(
        expected_df
    )
    assert values(find_candidates(postings_df, [query]), "doc_id") == [0, 3]
