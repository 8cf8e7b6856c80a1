"""Load the raw review export from CSV files into a typed table."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from starsift.schema import TABLE_SCHEMAS
from starsift.sources.csv_files import read_export
from starsift.sources.store import VersionedStore
from starsift.sources.tables import with_content_id

log = logging.getLogger(__name__)


def ingest_reviews(
    spark: SparkSession, export: str, table: str, force: bool = False
) -> bool:
    """Load the export into ``table``, skipping an existing table unless forced. Return whether it was written.

    If the export has no ``row_id``, one is derived from each row's content. Downstream sampling and
    splits are keyed on that ID, so they do not depend on the export's row order or file layout.
    """
    store = VersionedStore(spark, table)
    if store.exists() and not force:
        log.info("%s exists already; force the job to load it again.", table)
        return False
    reviews_df = read_export(spark, export, TABLE_SCHEMAS["reviews"])
    store.replace(
        reviews_df
        if "row_id" in reviews_df.columns
        else with_content_id(reviews_df, "row_id")
    )
    return True
