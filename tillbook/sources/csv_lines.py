"""Read CSV files into a DataFrame of lines, in parallel blocks regardless of file size.

Lines end in LF or CRLF. A line break inside quotes is part of the value, and the multiline record counts as one line.
Multiline parsing applies only to files with valid quoting. In a file with a stray quote, which would otherwise
consume the rest of the file, each physical line is a separate record.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import join_aggregate, broadcast_if_small
from tillbook.operators.windows import SlicedWindow
from tillbook.runtime.buckets import stage_bucketed
from tillbook.runtime.files import SharedPath
from tillbook.runtime.staging import stage

# A field is either fully double-quoted, with inner quotes doubled, or contains no quotes. The quantifiers
# are possessive so that matching takes linear time and no stack space, regardless of line length.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# Metadata files written alongside the data: success markers, commit markers and checksums.
_MARKER_FILE = re.compile(r"/(_SUCCESS|_(started|committed)_[^/]*|\.[^/]*\.crc)$")
_HAS_UNBALANCED_QUOTES = (
    """(octet_length(line_text) - octet_length(replace(line_text, '"'))) % 2"""
)
_STRIP_TRAILING_CR = (
    r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob as ``file_id`` (in file name order), ``file_name``, ``line_no`` and ``line_text``.

    Every file appears in the result. A file that is empty, is skipped by Spark because of its name or subfolder,
    or uses bare CR line endings yields a single empty line, and therefore has no header.
    """
    raw_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS block_hash",
        "monotonically_increasing_id() AS read_order",
        "value AS line_text",
    )
    if has_unbalanced_quotes := not raw_df.filter(
        f"{_HAS_UNBALANCED_QUOTES} = 1"
    ).isEmpty():
        staged_df = stage_bucketed(raw_df, "block_hash", "csv-lines")
    else:
        staged_df = stage(raw_df, "csv-lines", compact=True)
    blocks_df = broadcast_if_small(
        stage(_compute_block_offsets(staged_df, path), "csv-blocks")
    )
    lines_df = staged_df.join(blocks_df, ["file_name", "block_start"]).withColumn(
        "line_no", F.expr("read_order + shift")
    )
    if has_unbalanced_quotes:
        records_df = _merge_multiline_records(lines_df.filter("may_span"), blocks_df)
        lines_df = (
            lines_df.filter("NOT may_span").select(records_df.columns).union(records_df)
        )

    has_bare_cr = rf"""line_no = 1 AND regexp_replace({_STRIP_TRAILING_CR}, '"[^"]*+"', '') RLIKE '\r'"""
    unread_files_df = blocks_df.filter("shift IS NULL").selectExpr(
        "file_id", "file_name", "1L", "''"
    )
    line_text_expr = f"if({has_bare_cr}, '', {_STRIP_TRAILING_CR}) AS line_text"
    return lines_df.selectExpr("file_id", "file_name", "line_no", line_text_expr).union(
        unread_files_df
    )


def split_fields(line_expr: str) -> str:
    """Return SQL that splits a line into an array of unquoted fields, or null if its quoting is malformed."""
    return f"""
        CASE WHEN NOT contains({line_expr}, '"') THEN split({line_expr}, ',')
             WHEN {line_expr} RLIKE r'{_VALID_LINE_PATTERN}' THEN transform(
                 regexp_extract_all({line_expr} || ',', r'({_FIELD}),'),
                 field -> if(startswith(field, '"'), replace(substring(field, 2, length(field) - 2), '""', '"'), field)
             )
        END
    """


def _compute_block_offsets(lines_df: DataFrame, path: str) -> DataFrame:
    """Compute each block's ``file_id`` and ``shift``, the offset from read order to line number (null for unread files).

    ``open_before`` counts the lines with an odd number of quotes in the file's earlier blocks.
    """
    spark = lines_df.sparkSession
    file_names = [
        name
        for name in SharedPath(spark, path).matching_files()
        if not _MARKER_FILE.search(name)
    ]
    files_df = spark.createDataFrame(
        pa.table({"listed_name": pa.array(file_names, pa.string())})
    )
    blocks_df = lines_df.groupBy("file_name", "block_start").agg(
        F.count("*").alias("lines"),
        F.min("read_order").alias("first_read"),
        F.expr(f"sum({_HAS_UNBALANCED_QUOTES}) AS open"),
    )
    # Normalize the join keys: the two sides format local URIs with different numbers of slashes.
    join_condition = F.expr(
        "replace(file_name, ':///', ':/') = replace(listed_name, ':///', ':/')"
    )
    blocks_df = blocks_df.join(files_df, join_condition, "full").withColumn(
        "file_name", F.coalesce("file_name", "listed_name")
    )
    # These windows process one row per block, a list that Spark already held in memory to plan the scan.
    file_window = Window.partitionBy("file_name")
    lines_before = F.sum("lines").over(file_window.orderBy("block_start")) - F.col(
        "lines"
    )
    unbalanced_before = F.sum("open").over(file_window.orderBy("block_start")) - F.col(
        "open"
    )
    unbalanced_total = F.sum("open").over(file_window)
    return blocks_df.select(
        "file_name",
        "block_start",
        F.dense_rank()
        .over(Window.orderBy("file_name"))
        .cast("bigint")
        .alias("file_id"),
        (lines_before - F.col("first_read") + 1).alias("shift"),
        ((unbalanced_total > 0) & (unbalanced_total % 2 == 0)).alias("may_span"),
        unbalanced_before.alias("open_before"),
    )


def _merge_multiline_records(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Merge each line that starts inside quotes into the previous line, in files where the result is well-formed.

    Lines are bucketed by block and merged within it. Only records that span blocks are shuffled.
    """
    block_keys = ["block_hash", "file_id", "block_start"]
    quote_parity = F.expr(_HAS_UNBALANCED_QUOTES)
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    quote_state_df = lines_df.withColumn(
        "stays_open",
        (F.col("open_before") + F.sum(quote_parity).over(running_window)) % 2 == 1,
    )
    flagged_df = quote_state_df.withColumn(
        "continues", F.col("stays_open") != (quote_parity == 1)
    )
    # Validate line by line, so that no task has to collect everything between two stray quotes.
    balanced_line_expr = (
        f"""if(continues, '"', '') || {_STRIP_TRAILING_CR} || if(stays_open, '"', '')"""
    )
    file_validity_df = flagged_df.groupBy("file_id").agg(
        F.expr(
            f"bool_and({balanced_line_expr} RLIKE r'{_VALID_LINE_PATTERN}') AS is_sound"
        )
    )
    validated_flags = {
        name: F.col("is_sound") & F.col(name) for name in ("continues", "stays_open")
    }
    validated_df = (
        join_aggregate(flagged_df, file_validity_df, "file_id")
        .withColumns(validated_flags)
        .drop("is_sound")
    )

    merged_text = F.expr(
        r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n') AS line_text"
    )
    grouped_lines = validated_df.withColumn(
        "run", F.count_if(~F.col("continues")).over(running_window)
    ).groupBy(*block_keys, "run")
    boundary_flags = F.bool_and("continues").alias("continues"), F.bool_and(
        "stays_open"
    ).alias("stays_open")
    merged_df = grouped_lines.agg(
        F.min("line_no").alias("line_no"), merged_text, *boundary_flags
    )
    with_file_name_df = merged_df.join(
        blocks_df.select("file_id", "block_start", "file_name"),
        ["file_id", "block_start"],
    )
    fragments_df = stage(
        with_file_name_df.drop("block_hash", "block_start", "run"),
        "csv-pieces",
        compact=True,
    )

    spans_blocks = F.col("continues") | F.col("stays_open")
    spanning_window = SlicedWindow.over(
        stage(fragments_df.filter(spans_blocks), "csv-cut-pieces"),
        ["file_id"],
        ["line_no"],
    )
    with_record_start = spanning_window.with_running_max(
        first=F.expr("if(continues, NULL, line_no)")
    )
    records_df = (
        with_record_start.rows()
        .groupBy("file_id", "file_name", "first")
        .agg(merged_text)
    )
    reassembled_df = stage(
        records_df.withColumnRenamed("first", "line_no"), "csv-cut-records"
    )
    return (
        fragments_df.filter(~spans_blocks)
        .select(reassembled_df.columns)
        .union(reassembled_df)
    )
