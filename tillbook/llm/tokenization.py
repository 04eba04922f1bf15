"""Tokenise text with the ``tokenizers`` library for the operators that store or pack token ids."""

from __future__ import annotations

import os
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.functions.arguments import ColumnOrName
from tillbook.llm.arrays import RaggedArray, slice_texts
from tillbook.llm.columns import text_or_empty
from tillbook.llm.tasks import Batches, map_batches
from tillbook.llm.words import TOKEN_ID, WordSplitter, WordEncoder

_BYTES_PER_CALL = 6000


def load_tokenizer(filename: str, folder: str | None = None) -> Tokenizer:
    """Load a tokenizer file on the driver from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Truncation and padding are disabled so that every text is encoded in full.
    """
    tokenizer = Tokenizer.from_file(
        os.path.join(folder or os.environ.get("TOKENIZER_DIR", ""), filename)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokenize(docs: DataFrame, tokenizer: Tokenizer, eos_id: int) -> DataFrame:
    """Encode each full ``text`` (null as empty) and append ``eos_id``; return ``doc_id`` and ``ids`` in input order."""
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = WordEncoder(WordSplitter(tokenizer), partial(_encode_words, tokenizer))
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            for rows, ids in broadcast_encoder.value.encode(batch["text"]):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "ids": ids.append_to_rows(eos_id).to_arrow(),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(texts, encode, "doc_id long, ids binary")


def token_count(ids: ColumnOrName = "ids") -> Column:
    return (F.octet_length(ids) / TOKEN_ID.itemsize).cast("long")


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> RaggedArray:
    parts = []
    for rows in slice_texts(words, _BYTES_PER_CALL):
        word_batch = words[rows].to_numpy(zero_copy_only=False).tolist()
        encoding = tokenizer.encode(
            word_batch, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
        )
        parts.append(RaggedArray.of_lengths(np.array(encoding.ids, TOKEN_ID), lengths))
    return RaggedArray.stack(parts)
