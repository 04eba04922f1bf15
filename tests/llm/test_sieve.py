"""Tests for the Sieve membership filter: no false negatives, few false positives, and bounded size."""

from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import content, values
from tillbook.llm import sieve
from tillbook.llm.sieve import Sieve, may_hold


def test_filter_preserves_member_rows_with_few_false_positives(spark):
    df = with_conflicting_columns(
        spark.range(-5000, 5000).selectExpr("nullif(id, 1) AS id")
    )
    members_df = df.filter("id IS NULL OR id % 5 = 0")
    matched_rows = content(Sieve.of(members_df, "id").passing(df, "id"))
    assert not content(members_df) - matched_rows
    assert (matched_rows - content(members_df)).total() < 8000 / 40


def test_key_matches_only_its_own_tags(spark):
    df = spark.range(6)
    paged_df = Sieve.of(df, "id", F.col("id") % 2).with_page(df, "id", "page")
    assert values(paged_df.filter(may_hold("page", "id", 1)), "id") == [1, 3, 5]


def test_saturated_filter_respects_page_limit_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_PAGES", 2)
    members_df = spark.range(100_000)
    saturated_filter = Sieve.of(members_df, "id")
    assert saturated_filter.pages.count() == 2
    assert saturated_filter.passing(members_df, "id").count() == 100_000


def test_empty_filter_matches_no_rows(spark):
    assert Sieve.of(spark.range(0), "id").passing(spark.range(100), "id").isEmpty()
