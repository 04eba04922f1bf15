"""Tests for SetSketch registers, and for near-duplicate grouping against a brute-force all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    run_sql,
    with_conflicting_columns,
)
from tests.support import content, values
from tillbook.llm import linking, queries, queries_sql
from tillbook.llm.linking import SimilarityConfig
from tillbook.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillbook.llm.setsketch import JointEstimate, SetSketcher, merge
from tillbook.operators import joins


def make_words(prefix: str, count: int, start: int = 0) -> list[str]:
    return [f"{prefix}{i}" for i in range(start, start + count)]


def brute_force_groups(texts: list[str | None]) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    component_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged_ids = {component_ids[i], component_ids[j]}
            component_ids = [
                min(merged_ids) if label in merged_ids else label
                for label in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(component_ids)
    ]


def compute_groups(
    spark, texts: list[str | None], config: SimilarityConfig = SimilarityConfig()
) -> list[tuple]:
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, enumerate(texts))), config
    )
    return values(groups_df, "doc_id", "n_shingles", "component_id", "kept")


def make_joint_estimate(
    overlap: int, exclusive_sizes: tuple[int, int], num_pairs: int = 300
) -> JointEstimate:
    sketcher = SetSketcher(128)
    rng = np.random.default_rng(1)
    sketches = [], []
    for _ in range(num_pairs):
        elements = rng.integers(
            0, 2**64, exclusive_sizes[0] + overlap + exclusive_sizes[1], np.uint64
        )
        sketches[0].append(sketcher.sketch(elements[: exclusive_sizes[0] + overlap]))
        sketches[1].append(sketcher.sketch(elements[exclusive_sizes[0] :]))
    return JointEstimate(
        *map(np.array, sketches),
        *(np.full(num_pairs, overlap + size) for size in exclusive_sizes),
    )


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    sketcher = SetSketcher(128)
    merged = merge(sketcher.sketch(elements[:3000]), sketcher.sketch(elements[1000:]))
    assert (merged == sketcher.sketch(elements)).all()
    assert not sketcher.sketch(elements[:0]).any()


@pytest.mark.parametrize(
    ("shared", "own"),
    [(300, (50, 50)), (3, (1, 0)), (100, (0, 400)), (0, (9, 9)), (7, (0, 0))],
)
def test_joint_estimate_is_unbiased_and_prunes_only_dissimilar_pairs(shared, own):
    jaccard = shared / (shared + sum(own))
    estimate = make_joint_estimate(shared, own)
    assert estimate.most_likely().mean() == pytest.approx(jaccard, abs=0.01)
    assert estimate.most_likely().std() < 0.045
    assert (estimate.may_reach(0.75) == (jaccard >= 0.75)).all()


def test_groups_match_brute_force_for_thresholds_chains_and_edge_cases(spark):
    chain = [" ".join(make_words("c", 104, start)) for start in range(0, 100, 10)]
    random.Random(0).shuffle(chain)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        " ".join(make_words("at", 104)),
        " ".join(make_words("at", 79)),
        " ".join(make_words("under", 104)),
        " ".join(make_words("under", 78)),
        "One two",
        "one\t\nTWO ",
        "one two three",
        "É b",
        "é b",
        "one two",
    ]
    assert compute_groups(spark, texts) == brute_force_groups(texts)


@pytest.fixture(scope="module")
def crowded_texts() -> list[str]:
    """Generate many near duplicates, plus many texts with a shared passage and varying amounts of unique content."""
    rng, texts = random.Random(1), []
    for i in range(250):
        variant = make_words("w", 120)
        for pos in rng.sample(range(120), rng.choice([1, 1, 2, 3, 4, 6])):
            variant[pos] = f"edit{i}"
        texts.append(variant)
    for i in range(250):
        texts.append(
            make_words("p", 80)
            + make_words(f"own{i}-", rng.choice([3, 10, 16, 24, 30, 40, 60, 60, 60]))
        )
        if i % 10 == 0:
            texts.append([*texts[-1], "more"])
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def test_finds_all_links_in_large_buckets_without_all_pairs_comparison(
    spark, monkeypatch, crowded_texts
):
    pair_counts = []
    original_link = linking._Linker.link

    def link_spy(linker, pairs):
        pair_counts.append(pairs.count())
        original_link(linker, pairs)

    monkeypatch.setattr(linking._Linker, "link", link_spy)
    assert compute_groups(spark, crowded_texts) == brute_force_groups(crowded_texts)
    assert sum(pair_counts) < 30 * len(crowded_texts)


def test_finds_links_missed_by_initial_pivots_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    rng = random.Random(2)
    passages = [make_words(f"p{i}-", 40) for i in range(9)]
    subsets = [sorted(rng.sample(range(9), 7)) for _ in range(40)]
    texts = [
        " ".join(word for i in subset for word in passages[i]) + f" {n}"
        for n, subset in enumerate(subsets)
    ]
    assert compute_groups(
        spark, texts, SimilarityConfig(crowd=12)
    ) == brute_force_groups(texts)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (" ".join(make_words(prefix, 60)) for prefix in "abc")
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a + " more"),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (1, None), (2, " "), (2, " ")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert values(deduplicated_df, "doc_id", "text") == [
        (1, None),
        (2, " "),
        (5, text_a),
        (5, text_b),
        (None, text_c),
    ]
    assert deduplicated_df.columns == docs.columns
    assert content(deduplicated_df) <= content(docs)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, sample_dir, "documents")
    assert values(queries.near_duplicate_groups(spark, sample_dir)) == expected
