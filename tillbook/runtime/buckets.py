"""Parquet folders bucketed and sorted by a join key to avoid a shuffle.

Spark only gets bucketing metadata from a catalog table, so each read or write registers a temporary one.
The table is external, so dropping it keeps the files, and no persistent metastore is needed between runs.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.runtime.files import SharedPath
from tillbook.runtime.staging import staging_folder

# Use enough buckets per write task that two tasks rarely write to the same bucket.
_BUCKETS_PER_TASK = 8


@dataclass(frozen=True)
class Buckets:
    key: str
    count: int

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition the other side of a join to match the bucket layout."""
        return df.repartition(self.count, self.key)

    def write(self, df: DataFrame, folder: str, mode: str = "error") -> None:
        with _temporary_table(df.sparkSession) as table_name:
            # Rebalancing by Spark's bucket ID splits a skewed bucket across several tasks and files.
            with_bucket_id = df.withColumn(
                "_bucket", F.pmod(F.hash(self.key), F.lit(self.count))
            )
            rebalanced = with_bucket_id.hint("rebalance", "_bucket").drop("_bucket")
            writer = rebalanced.write.bucketBy(self.count, self.key).sortBy(self.key)
            writer.saveAsTable(
                table_name, "parquet", mode, path=_location(df.sparkSession, folder)
            )

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read ``folder`` recursively as a bucketed table."""
        with _temporary_table(spark) as table_name:
            layout = f"CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS OPTIONS (recursiveFileLookup true)"
            location = (
                _location(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
            )
            columns = schema.toNullable().toDDL()
            spark.sql(
                f"CREATE TABLE {table_name} ({columns}) USING parquet {layout} LOCATION '{location}'"
            )
            return spark.table(table_name)


def stage_bucketed(df: DataFrame, key: str, label: str) -> DataFrame:
    """Stage ``df`` bucketed by ``key`` so that windows and aggregations on that key need no shuffle.

    Each input partition should contain only a few distinct keys.
    """
    spark = df.sparkSession
    folder = staging_folder(spark, label)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets = Buckets(
        key, min(_BUCKETS_PER_TASK * max(df.rdd.getNumPartitions(), 1), max_buckets)
    )
    with _temporary_table(spark) as table_name:
        writer = df.write.bucketBy(buckets.count, key)
        writer.saveAsTable(
            table_name, "parquet", path=_location(spark, folder), compression="zstd"
        )
    return buckets.read(spark, folder, df.schema)


def _location(spark: SparkSession, folder: str) -> str:
    # The catalog would resolve a relative path against its warehouse directory.
    return unquote(SharedPath(spark, folder).qualified())


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillbook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
