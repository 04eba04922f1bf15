"""Group near-duplicate documents using locality-sensitive hashing (LSH) over SetSketch registers.

A sketch is computed for every text, and exact duplicates are collapsed into one *node*. Nodes that match on a band
of registers share a bucket; :mod:`tillbook.llm.linking` estimates and verifies similarity within each bucket.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import text_or_empty
from tillbook.llm.linking import SimilarityConfig, link_buckets
from tillbook.llm.setsketch import REGISTER, SetSketcher
from tillbook.llm.shingles import shingle_hashes
from tillbook.llm.sieve import Sieve
from tillbook.llm.tasks import Batches, map_batches
from tillbook.operators.columns import unique_column_name
from tillbook.operators.joins import join_aggregate, broadcast_if_small, fits_broadcast
from tillbook.runtime.staging import stage, stage_and_measure

_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "fingerprint": pa.binary(),
        "size": pa.int64(),
        "registers": pa.binary(),
    }
)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Link documents with similar shingle sets and label the resulting connected components.

    Returns, per input row, ``doc_id``, a ``fingerprint`` of the text, ``n_shingles``, ``component_id`` (the
    group's smallest id) and ``kept`` (whether it is the group's first document, ordered by id and then fingerprint).

    A null, empty or blank text has no shingles and forms a singleton group. Rows with the same id but different
    texts are separate documents, and duplicate rows get the same result. Null ids sort last, so ``component_id``
    is null only if every id in the group is null. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(
        _document_key().alias("id"), text_or_empty().cast("binary").alias("text")
    ).select("id.*", "text")
    schema = "doc_id long, fingerprint binary, size long, registers binary"
    sketches = stage(
        map_batches(texts, partial(_compute_sketches, similarity), schema), "sketches"
    )
    by_fingerprint = sketches.filter("size > 0").groupBy(
        "fingerprint", "size", "registers"
    )
    deduplicated = by_fingerprint.agg(F.min("doc_id").alias("doc_id"))
    nodes = stage(
        deduplicated.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    members = _find_shared_buckets(nodes, similarity)
    candidates = stage(
        nodes.join(members.select("node").distinct(), "node"), "contenders"
    )
    labels = link_buckets(
        members, candidates, _materialise_node_texts(candidates, texts), similarity
    )

    labelled = nodes.join(broadcast_if_small(labels), "node", "left").select(
        "fingerprint",
        "component",
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint").alias(
            "own"
        ),
    )
    canonical = (
        labelled.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("own").alias("first"))
    )
    lookup = join_aggregate(labelled, canonical, "component").selectExpr(
        "fingerprint", "nvl(first, own) AS first"
    )
    return sketches.join(lookup, "fingerprint", "left").selectExpr(
        "doc_id",
        "fingerprint",
        "size AS n_shingles",
        "if(size = 0, doc_id, first.doc_id) AS component_id",
        "size = 0 OR (doc_id <=> first.doc_id AND fingerprint = first.fingerprint) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the first document of each group from :func:`near_duplicate_groups`, preserving all columns.

    If multiple rows have that document's id and text, only one is retained.
    """
    join_key = unique_column_name(docs, "identity")
    groups = near_duplicate_groups(docs, similarity)
    counts = groups.groupBy(
        F.struct("doc_id", "fingerprint").alias(join_key), "kept"
    ).count()
    dupes, metrics = stage_and_measure(
        counts.filter("NOT kept OR count > 1"), "affected", repeated=F.count_if("kept")
    )
    keyed_docs = docs.withColumn(join_key, _document_key())
    dupes = broadcast_if_small(dupes)
    deduplicated = keyed_docs.join(dupes.select(join_key), join_key, "left_anti")
    if metrics["repeated"]:
        exact_dupes = keyed_docs.join(
            dupes.filter("kept").select(join_key), join_key, "left_semi"
        )
        deduplicated = deduplicated.union(exact_dupes.dropDuplicates([join_key]))
    return deduplicated.drop(join_key)


def _document_key() -> Column:
    fingerprint = F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), fingerprint.alias("fingerprint")
    )


def _compute_sketches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    sketcher = SetSketcher(similarity.bands * similarity.band_registers)
    for batch in batches:
        sizes, registers = [], []
        for text in batch["text"]:
            hashes = shingle_hashes(text.as_py(), similarity.shingle_words)
            sizes.append(len(hashes))
            registers.append(sketcher.sketch(hashes).tobytes())
        yield pa.record_batch(
            [batch["doc_id"], batch["fingerprint"], sizes, registers],
            schema=_SKETCH_SCHEMA,
        )


def _find_shared_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a row per ``node`` in each ``bucket`` with multiple ``members``, using its smallest node as ``pivot``."""
    band_bytes = similarity.band_registers * REGISTER.itemsize
    bands = nodes.select(
        "node",
        "size",
        "registers",
        F.explode(F.lit(list(range(similarity.bands)))).alias("band"),
    )
    bucket = F.xxhash64(
        "band", F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    )
    entries = bands.select(bucket.alias("bucket"), "node", "size")
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("node").alias("pivot")
    )
    return stage(
        join_aggregate(entries, bucket_stats.filter("members > 1"), "bucket", "inner"),
        "members",
    )


def _materialise_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Stage each ``node`` with its ``text`` to avoid rescanning the corpus for each verification pass."""
    join_key = F.struct("doc_id", "fingerprint").alias("identity")
    node_keys = nodes.select(join_key, "node")
    keyed_texts = texts.select(join_key, "text")
    if fits_broadcast(node_keys):
        node_texts = keyed_texts.join(F.broadcast(node_keys), "identity")
    else:
        node_texts = (
            Sieve.of(node_keys, "identity")
            .passing(keyed_texts, "identity")
            .join(node_keys, "identity")
        )
    return stage(node_texts.select("node", "text").dropDuplicates(["node"]), "texts")
