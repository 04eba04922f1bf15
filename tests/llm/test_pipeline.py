"""Tests for each stage of the corpus pipeline. The injected texts and the credential are synthetic."""

import corpus_pipeline
from tests.llm.support import (
    documents,
    reference_token_ids,
    serialize_token_ids,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import content, values
from tillbook.runtime.staging import stage


def test_each_stage_drops_only_expected_rows(spark, sample_dir, byte_tokenizer):
    docs_by_prefix = {
        row["text"][:9]: row
        for row in read_sample_table(sample_dir, "documents")[:60]
        if "=" not in row["text"]
    }
    clean = [
        (row["doc_id"], row["text"][:600], row["lang"])
        for row in docs_by_prefix.values()
        if len(row["text"]) > 600
    ]
    clean = [row for row in clean if "AKIA" not in row[1]][:24]
    reordered_text = " ".join(reversed(clean[2][1].split()))
    rejects_by_stage = {
        "language_id": [(1000, None, None), (1001, "", "en"), (1002, "12 34 %%", "en")],
        "near_dedup": [
            (1003, *clean[0][1:]),
            (1004, clean[1][1] + " and more", None),
            clean[3],
            (None, *clean[4][1:]),
        ],
        "secret_scan": [
            (1005, f"{reordered_text} password=made-up-value", clean[2][2])
        ],
    }
    clean.append((1006, f"{' '.join(sorted(clean[5][1].split()))} " * 900, None))

    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*clean, *(row for rows in rejects_by_stage.values() for row in rows)],
        )
    )
    for stage_name, transform in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(transform(spark, docs_df, sample_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert content(filtered_df) == content(docs_df) - content(
            with_conflicting_columns(documents(spark, rejects_by_stage[stage_name]))
        )
        docs_df = filtered_df

    pieces = values(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir),
        "doc_id",
        "start",
        "ids",
    )
    assert b"".join(ids for _, _, ids in pieces) == b"".join(
        serialize_token_ids([*reference_token_ids(byte_tokenizer, text), 0])
        for _, text, _ in sorted(clean)
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
