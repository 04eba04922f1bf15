"""Track which files of a table an incremental step has not processed yet.

Files are immutable. The files that one write adds to one partition form a *commit*, identified by their
file names. A step that tracks the commits it has processed therefore never misses a row, regardless of which
job wrote it or where a previous run stopped. A rewritten partition is a new commit.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.runtime.files import SharedPath

# A part file's name contains the UUID that Spark assigns to all files from the same write.
_PART_FILE = r"part-\d+-([0-9a-f-]{36})[^/]*$"
_COMMIT_ID_DIGITS = 15


def get_commit_globs(table_df: DataFrame) -> dict[int, str]:
    """Map the ID of each commit in the input files of ``table_df`` to a glob matching its files."""
    # Concatenate in the JVM, since fetching a large array costs one Py4J call per element.
    wrap_array = getattr(
        table_df.sparkSession._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray
    file_listing = wrap_array(table_df._jdf.inputFiles()).mkString("\n")
    globs = {
        re.sub(_PART_FILE, r"part-*\1*", file) for file in file_listing.splitlines()
    }
    globs_by_digest = {
        hashlib.sha256("/".join(glob.split("/")[-2:]).encode()).hexdigest(): glob
        for glob in globs
    }
    return {
        int(digest[:_COMMIT_ID_DIGITS], 16): unquote(glob)
        for digest, glob in globs_by_digest.items()
    }


def with_commit_id(table_df: DataFrame, output_column: str) -> DataFrame:
    """Add a column with each row's commit ID, matching the IDs from :func:`get_commit_globs`."""
    digest = F.sha2(
        F.regexp_replace(
            F.substring_index("_metadata.file_path", "/", -2), _PART_FILE, "part-*$1*"
        ),
        256,
    )
    return table_df.withColumn(
        output_column,
        F.conv(F.substring(digest, 1, _COMMIT_ID_DIGITS), 16, 10).cast("bigint"),
    )


class Bookmark:
    """Tracks the commits that a step has processed. Losing the bookmark only causes them to be reprocessed."""

    def __init__(self, file: SharedPath):
        self._file = file

    @contextmanager
    def advancing(self, commit_globs: Mapping[int, str]) -> Iterator[list[str]]:
        """Yield the globs of unprocessed commits, and mark them as processed if the block exits without an error."""
        processed_ids = set(map(int, self._file.read_text().split()))
        yield [
            glob
            for commit_id, glob in commit_globs.items()
            if commit_id not in processed_ids
        ]
        self._file.write_text("\n".join(map(str, commit_globs)))

    def reset(self) -> None:
        self._file.write_text()
