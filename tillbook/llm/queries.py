"""Queries that run the corpus operators on a directory of Parquet tables, as functions of ``(spark, data_dir)``.

Large outputs (ids, texts, spans) are reported as digests, so results can be compared across runs or systems.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import bpe, chat, near_duplicates, packing, token_files
from tillbook.llm.extraction import extract_main_text
from tillbook.llm.language import identify_language, train_language_model
from tillbook.llm.neighbours import MultiIndex
from tillbook.llm.tokenization import load_tokenizer, token_count
from tillbook.llm.top_k import top_inner_products
from tillbook.runtime.files import SharedPath
from tillbook.runtime.staging import staging_folder

WORD_TOKENIZER = "word_bpe_49k.json"
STORED_END_ID = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKED_END_ID = 0

_IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"
_IS_QUERY_VECTOR = "vec_id % 50 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        (SharedPath(spark, str(data_dir)) / f"{name}.parquet").uri
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.expr(_IS_HELD_OUT)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours by cosine similarity for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return MultiIndex.build(vectors).nearest(vectors.filter(_IS_QUERY_VECTOR))


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top five inner products of the quantised vectors for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors.filter(_IS_QUERY_VECTOR), vectors)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    groups = near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"),
        load_tokenizer(WORD_TOKENIZER),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        token_count().alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, read them back and return each one's offset, length and checksum."""
    folder = staging_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, folder, load_tokenizer(WORD_TOKENIZER), STORED_END_ID
    )
    stored = token_files.read_token_files(spark, folder)
    return stored.select(
        "doc_id",
        "start",
        token_count().alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return each piece's position and token id checksum."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack the documents and return each piece with its ``ids`` and ``ids_crc32`` checksum."""
    pieces = packing.pack_documents(docs, load_tokenizer(BYTE_TOKENIZER), PACKED_END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations and return digests of the turns and loss text parsed back from the output."""
    template = chat.ChatTemplate()
    parsed = chat.assemble_conversations(
        chat.build_chat_segments(turns, template)
    ).withColumns(
        {
            "turns": template.parse("text"),
            "loss": chat.extract_loss_text("segments", template),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "is_valid",
    )
