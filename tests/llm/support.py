"""Helpers and small corpora for the LLM tests. All texts are synthetic."""

from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_df

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "It's   two  spaces,\n\n\nand I'LL  go ",
    "ÉCOLE école İstanbul ΟΔΟΣ ǅ ß K",
    "no break line　wide\u0085next   x",
    "漢字かな 한글 한 👩‍👩‍👧 \U0010ffff",
    "nul\x00byte \x1c\x1f \x7f",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endof",
    "aaaaaaa " + "!" * 131 + " " + "ab" * 300 + " 1234567890",
    "x" * 50_000,
    "A long text, of many words. " * 60_000,
]
# Covers null, duplicate and boundary IDs, including one fully duplicated row.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (None, None),
    (3, "same id"),
    (3, "a"),
    (-(2**63), "least"),
    (2**63 - 1, "greatest"),
]
# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "ids start length offset sequence_id size node bucket fingerprint identity kept count guess score lang_pred "
    "secrets satisfies candidate_id trigram tile rank query_id code low position loss number state digest decoded "
    "page bits"
).split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) rows."""
    return create_df(
        spark,
        [dict(zip(("doc_id", "text", "lang"), row)) for row in rows],
        DOCUMENT_COLUMNS,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("the caller's"))
    )


def read_sample_table(sample_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str, table: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return sorted(connection.sql(sql).fetchall())


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def serialize_token_ids(token_ids: Sequence[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()
