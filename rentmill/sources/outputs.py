"""Tables that jobs write under an output root."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentmill.schemas import (
    LISTINGS,
    LONG,
    POSITION_COLUMNS,
    RAW_PAGES,
    SNAPSHOT_KEY,
    TEXT,
    struct,
)
from rentmill.sources import files
from rentmill.sources.store import Table
from rentmill.workspace import new_scratch_path

# Archived pages also store the key of their source fetch, when known.
ARCHIVE = struct(RAW_PAGES, run_id=TEXT, fetch_seq=LONG)


class Outputs:
    """An output root. Jobs write only to their own named folders inside it.

    If no root is given, the job is a trial run that writes to scratch space, which is deleted when
    the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the folder ``name`` under the output root."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        never_null: str | None = None,
    ) -> Table:
        """Return a handle to the table ``name``, which may not exist yet."""
        path = self.path(name)
        return Table(
            self.spark, path, schema, partition_by, sort_by, file_format, never_null
        )

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a Parquet table (per partition, if partitioned) and return its contents."""
        table = self.table(name, df.schema, partition_by)
        table.overwrite(df)
        return table.read()

    def save_model(self, name: str, model: PipelineModel) -> PipelineModel:
        """Overwrite a model and return the reloaded copy, so scores match those of later loads."""
        files.claim(self.spark, self.path(name))
        model.write().overwrite().save(self.path(name))
        return PipelineModel.load(self.path(name))

    def listings(self) -> Table:
        """Return the listings table: gzip JSON Lines in site order, partitioned by date and city."""
        return self.table(
            "listings",
            LISTINGS,
            SNAPSHOT_KEY,
            ["listing_page", *POSITION_COLUMNS],
            "json",
        )

    def archive(self) -> Table:
        """Return the archive of each page's latest body: Parquet partitioned by date and city."""
        page_column = "listing_page"
        return self.table(
            "raw_pages", ARCHIVE, SNAPSHOT_KEY, [page_column], never_null=page_column
        )
