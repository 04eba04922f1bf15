"""Binary token files: a flat array of token ids with Elias-Fano encoded document boundaries.

A folder contains shard files, whose names sort in document order, and a Parquet ``manifest`` table that is
written last and records each shard's global offset. The shard layout, all little-endian, is:

1. the concatenated token ids of its documents, as 16-bit integers if the vocabulary fits, otherwise 32-bit;
2. the document offsets into that array, followed by its length, Elias-Fano encoded;
3. the document ids relative to the first one, Elias-Fano encoded; documents with a null id come first;
4. a fixed-size footer.

A trainer can memory-map part 1 and locate any document with a *select* query, using under two index bytes
per document.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.errors import TableExistsError
from tillbook.llm.arrays import RaggedArray, slice_by_size
from tillbook.llm.elias_fano import EliasFano
from tillbook.llm.tasks import Batches, map_batches
from tillbook.llm.tokenization import tokenize
from tillbook.llm.words import TOKEN_ID
from tillbook.runtime.files import SharedPath
from tillbook.runtime.session import shuffle_partitions

DOCUMENTS_PER_SHARD = 2**18

_MAGIC = b"TOKENEF1"
# Footer fields: bytes per token id, byte sizes of parts 1, 2 and 3, first document id, magic bytes.
_FOOTER = struct.Struct("<BQQQq8s")
_MANIFEST = "manifest"
_SHARD_COLUMNS = "file string, documents long, tokens long, index_bytes long"
_DOCUMENTS_PER_READ = 2**12
_TOKENS_PER_READ = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    eos_id: int,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Write each row's full tokenised ``text`` and ``eos_id`` to a new folder in ``doc_id`` order; return the manifest.

    Each row is one document, and a null or empty text produces only the EOS token. Null ids sort first, and rows
    with duplicate ids are ordered by a hash of their text. Other columns are ignored. An empty input produces an
    empty manifest. Each shard is written to a temporary file and renamed once complete, so task retries are safe.
    """
    spark = docs.sparkSession
    target = SharedPath(docs.sparkSession, folder)
    if target.names():
        raise TableExistsError(f"{folder} is not empty")
    target.make_folder()
    order = (F.col("doc_id"), F.xxhash64("text"))
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    id_type = np.dtype(
        "<u2" if max(eos_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    )
    write = partial(_write_partition, target.qualified(), id_type, documents_per_shard)
    shards = map_batches(tokenize(ordered, tokenizer, eos_id), write, _SHARD_COLUMNS)
    # An unpartitioned window is safe here because there is only one row per file.
    preceding_shards = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    manifest = shards.withColumn(
        "start", F.coalesce(F.sum("tokens").over(preceding_shards), F.lit(0))
    )
    manifest.write.parquet((target / _MANIFEST).uri)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's ``file``, ``documents``, ``tokens``, ``index_bytes`` and ``start`` (global token offset)."""
    return spark.read.schema(f"{_SHARD_COLUMNS}, start long").parquet(
        (SharedPath(spark, folder) / _MANIFEST).uri
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``ids`` and ``start`` (global token offset)."""
    shards = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartition(shuffle_partitions(spark), "file")
    )
    read = partial(_read_partition, SharedPath(spark, folder).qualified())
    return map_batches(shards, read, "doc_id long, start long, ids binary")


class Shard:
    """A random-access reader for the documents in an open shard file, indexed by position."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER.size, max(file.size() - _FOOTER.size, 0))
        if not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        width, token_bytes, boundary_bytes, doc_id_bytes, self._first_doc_id, _ = (
            _FOOTER.unpack(footer)
        )
        self._file = file
        self._id_type = np.dtype(f"<u{width}")
        self._boundaries = EliasFano.from_bytes(
            file.read_at(boundary_bytes, token_bytes)
        )
        self._doc_ids = EliasFano.from_bytes(
            file.read_at(doc_id_bytes, token_bytes + boundary_bytes)
        )

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the token offsets of the documents in ``[start, stop)``, plus the end offset of the last one."""
        return self._boundaries.take(np.arange(start, stop + 1)).astype(np.int64)

    def ids(self, start: int, stop: int) -> RaggedArray:
        offsets = self.offsets(start, stop)
        width = self._id_type.itemsize
        content = self._file.read_at(
            (offsets[-1] - offsets[0]) * width, offsets[0] * width
        )
        return RaggedArray(
            np.frombuffer(content, self._id_type).astype(TOKEN_ID), offsets - offsets[0]
        )

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        indexes = np.arange(start, stop) - (len(self) - self._doc_ids.count)
        non_null_ids = (
            self._doc_ids.take(indexes[indexes >= 0]).view(np.int64)
            + self._first_doc_id
        )
        return pa.concat_arrays(
            [
                pa.nulls(len(indexes) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )


def _write_partition(
    folder: str, id_type: np.dtype, documents_per_shard: int, batches: Batches
) -> Batches:
    fs, root = FileSystem.from_uri(folder)
    for shard_index, parts in groupby(
        _split_by_shard(batches, documents_per_shard), key=lambda part: part[0]
    ):
        name = f"shard-{TaskContext.get().partitionId():08d}-{shard_index:06d}.tokens"
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as file:
            stats = _write_shard(file, id_type, (batch for _, batch in parts))
        fs.move(temp_path, f"{root}/{name}")
        yield pa.RecordBatch.from_pylist([{"file": name, **stats}])


def _split_by_shard(
    batches: Batches, shard_size: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(shard_index, batch)`` pairs, splitting batches at shard boundaries every ``shard_size`` rows."""
    row_count = 0
    for batch in batches:
        while len(batch):
            shard_index, offset = divmod(row_count, shard_size)
            part = batch[: shard_size - offset]
            batch = batch[shard_size - offset :]
            row_count += len(part)
            yield shard_index, part


def _write_shard(
    file: pa.NativeFile, id_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> dict[str, int]:
    lengths, doc_id_batches = [[0]], []
    for batch in batches:
        ids = RaggedArray.from_arrow(batch["ids"], TOKEN_ID)
        file.write(ids.values.astype(id_type))
        lengths.append(ids.lengths)
        doc_id_batches.append(batch["doc_id"].drop_null().to_numpy().copy())
    offsets = np.concatenate(lengths).cumsum()
    doc_ids = np.concatenate(doc_id_batches)
    n_tokens = int(offsets[-1])
    first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
    boundaries = EliasFano.encode(offsets).to_bytes()
    encoded_doc_ids = EliasFano.encode(
        (doc_ids - first_doc_id).view(np.uint64)
    ).to_bytes()
    sizes = (n_tokens * id_type.itemsize, len(boundaries), len(encoded_doc_ids))
    file.write(
        boundaries
        + encoded_doc_ids
        + _FOOTER.pack(id_type.itemsize, *sizes, first_doc_id, _MAGIC)
    )
    return {
        "documents": len(offsets) - 1,
        "tokens": n_tokens,
        "index_bytes": len(boundaries),
    }


def _read_partition(folder: str, batches: Batches) -> Batches:
    fs, root = FileSystem.from_uri(folder)
    for batch in batches:
        for entry in batch.to_pylist():
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                yield from _read_shard(Shard(file), entry["start"])


def _read_shard(shard: Shard, start: int) -> Batches:
    for batch_start in range(0, len(shard), _DOCUMENTS_PER_READ):
        offsets = shard.offsets(
            batch_start, min(batch_start + _DOCUMENTS_PER_READ, len(shard))
        )
        for rows in slice_by_size(np.diff(offsets), _TOKENS_PER_READ):
            span = (batch_start + rows.start, batch_start + rows.stop)
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids(*span),
                    "start": start + offsets[rows],
                    "ids": shard.ids(*span).to_arrow(),
                }
            )
