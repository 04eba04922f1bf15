"""Pack documents into training sequences using shortest-pack-first histogram packing.

The packing plan (based on Krell et al., 2021) is built from the number of pieces of each length, so its size
depends on the sequence length rather than the corpus size. The ``n``-th piece of a given length is then
assigned to the plan's ``n``-th slot for that length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.tokenization import token_count, tokenize
from tillbook.llm.words import TOKEN_ID
from tillbook.operators.joins import broadcast_if_small, within_broadcast_limits
from tillbook.runtime.staging import stage

SEQUENCE_LENGTH = 1024


class Placement(NamedTuple):
    """An assignment of ``places`` equal-length, consecutively ranked pieces to consecutive sequences at one offset."""

    length: int
    first_rank: int
    places: int
    first_sequence: int
    offset: int


class _Pattern(NamedTuple):
    """Consecutive sequences with the same piece lengths, totalling ``filled`` tokens each."""

    filled: int
    first_sequence: int
    sequences: int


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenise each row's full ``text``, append ``eos_id`` and :func:`pack` the result.

    A null or empty text produces one piece containing only the EOS token.
    """
    return pack(tokenize(docs, tokenizer, eos_id), capacity)


def pack(tokens: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack each row's ``ids`` into sequences of at most ``capacity`` tokens, numbered from 0.

    A document is split only if it exceeds ``capacity``, into full-length pieces and a remainder. Returns one row
    per piece with ``doc_id``, ``start`` (within the document), ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` (within the sequence). Pieces of equal length are assigned in input partition
    order. Each row is a separate document, even if its id is null or duplicated. Null or empty ``ids`` produce
    no pieces, and an empty input produces no sequences. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    # Each task numbers its own pieces, so ranking needs no shuffle, however skewed the lengths are.
    # Sort longest first: Parquet estimates page sizes from the first rows and would otherwise write huge pages.
    sorted_pieces = _cut(tokens, capacity).sortWithinPartitions(
        F.desc("length"), "doc_id", "start"
    )
    id_columns = {
        "task": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    pieces = stage(sorted_pieces.withColumns(id_columns), "pieces")
    running_total = F.sum("pieces").over(Window.partitionBy("length").orderBy("task"))
    counts = pieces.groupBy("length", "task").agg(
        F.count("*").alias("pieces"), F.min("serial").alias("first")
    )
    runs = stage(
        counts.withColumn(
            "serial_to_rank", running_total - F.col("pieces") - F.col("first")
        ),
        "runs",
    )

    histogram = dict(runs.groupBy("length").agg(F.sum("pieces")).collect())
    plan = np.array(list(shortest_pack_first(histogram, capacity)), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements = tokens.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=["size", *Placement._fields[1:]])
    )
    if within_broadcast_limits(len(plan), plan.nbytes):
        placements = F.broadcast(placements)

    ranked = pieces.join(broadcast_if_small(runs), ["length", "task"])
    slot = F.col("serial") + F.col("serial_to_rank") - F.col("first_rank")
    assigned = ranked.join(
        placements,
        (F.col("length") == F.col("size")) & (slot >= 0) & (slot < F.col("places")),
    )
    sequence_id = (F.col("first_sequence") + slot).alias("sequence_id")
    return assigned.select(
        "doc_id", "start", "length", "ids", "doc_tokens", sequence_id, "offset"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, unpadded ``n_tokens`` and piece ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which can be batched as is.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, TOKEN_ID).tobytes().hex()), pad_length)
    )
    ids = F.concat(
        F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)),
        padding,
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign pieces, longest first, to the least-filled sequences, allocating new sequences when none has room.

    Each length adds at most two patterns, so there are at most ``2 * capacity`` patterns.
    """
    patterns: list[_Pattern] = []
    n_sequences = 0
    for length, total in sorted(histogram.items(), reverse=True):
        n_assigned = 0
        while n_assigned < total:
            if patterns and patterns[0].filled + length <= capacity:
                pattern = heapq.heappop(patterns)
            else:
                pattern = _Pattern(
                    0, n_sequences, -((n_assigned - total) // (capacity // length))
                )
                n_sequences += pattern.sequences
            n_slots = min(pattern.sequences, total - n_assigned)
            yield Placement(
                length, n_assigned, n_slots, pattern.first_sequence, pattern.filled
            )
            n_assigned += n_slots
            heapq.heappush(
                patterns,
                _Pattern(pattern.filled + length, pattern.first_sequence, n_slots),
            )
            if n_slots < pattern.sequences:
                remainder = _Pattern(
                    pattern.filled,
                    pattern.first_sequence + n_slots,
                    pattern.sequences - n_slots,
                )
                heapq.heappush(patterns, remainder)


def _cut(tokens: DataFrame, capacity: int) -> DataFrame:
    width = TOKEN_ID.itemsize
    pieces = F.transform(
        F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity)),
        lambda pos: F.struct(
            pos.alias("start"),
            F.substring("ids", pos * width + 1, capacity * width).alias("ids"),
        ),
    )
    nonempty_docs = tokens.select(
        "doc_id", "ids", token_count().alias("doc_tokens")
    ).filter("doc_tokens > 0")
    return nonempty_docs.select("doc_id", "doc_tokens", F.inline(pieces)).withColumn(
        "length", token_count()
    )
