"""Readers for a folder of Parquet extracts: the incoming feed, lookup tables and a warehouse export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.operators.columns import conform_columns
from tillbook.operators.enrichment import enrich
from tillbook.runtime.files import SharedPath
from tillbook.warehouse import layout


class Dataset:
    """Reads the extracts in ``folder``, each a Parquet file or folder named ``<table>.parquet``.

    Extracts are read on demand, so any that a job does not need may be absent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = SharedPath(spark, str(folder))

    def feed(self) -> DataFrame:
        """Read incoming payments, including ``feed_seq`` and ``arrived_at``, without enforcing a schema."""
        return self.spark.read.parquet(self._path("txn_feed").uri)

    def csv_lines(self) -> DataFrame:
        """Read the delivered CSV files, one row per line."""
        return self._open("txn_csv_lines", schemas.CSV_LINE)

    def raw(self) -> DataFrame:
        """Read the audit trail."""
        return self._open("raw_transactions", schemas.RAW)

    def stored(self) -> DataFrame:
        """Read the stored transactions, without their derived columns."""
        return self._open("stored_transactions", schemas.STORED)

    def alerts(self) -> DataFrame:
        return self._open("fraud_alerts", schemas.ALERT)

    def summaries(self) -> DataFrame:
        return self._open("prior_daily_summary", schemas.DAILY_SUMMARY)

    def reviews(self) -> DataFrame:
        """Read pending analyst updates to alerts."""
        return self._open("alert_reviews", schemas.ALERT_REVIEW)

    def labels(self) -> DataFrame:
        """Read the labels later assigned to payments: fraud or genuine."""
        return self._open("fraud_labels", schemas.FRAUD_LABEL)

    def regions(self) -> DataFrame | None:
        """Read the region lookup table, or return None to use the built-in one."""
        return self._open_if_present("location_regions", schemas.LOCATION_REGION)

    def categories(self) -> DataFrame | None:
        """Read the category lookup table, or return None to use the built-in one."""
        return self._open_if_present("type_categories", schemas.TYPE_CATEGORY)

    def read(self, table_name: str, only: Column | None = None) -> DataFrame:
        """Read an exported table by its warehouse name, with the full warehouse schema.

        ``only`` is a predicate on the exported columns. Unlike a downstream filter, it avoids enriching excluded rows.
        """
        if table_name == layout.TRANSACTIONS.name:
            enriched_df = enrich(self.stored(), regions=self.regions(), only=only)
            return conform_columns(enriched_df, layout.TRANSACTIONS.schema)
        readers = {
            layout.RAW.name: self.raw,
            layout.ALERTS.name: self.alerts,
            layout.SUMMARIES.name: self.summaries,
        }
        df = readers[table_name]()
        return df if only is None else df.filter(only)

    def stored_ids(self, table_name: str, batch: DataFrame) -> DataFrame:
        """Return the whole table, since an export has no ID index."""
        return self.read(table_name)

    def _path(self, table_name: str) -> SharedPath:
        return self._folder / f"{table_name}.parquet"

    def _open(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table_name).uri)

    def _open_if_present(self, table_name: str, schema: StructType) -> DataFrame | None:
        return (
            self._open(table_name, schema) if self._path(table_name).exists() else None
        )
