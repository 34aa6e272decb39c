"""Row versioning for append-only landing tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from spoolhouse.functions.times import literal, utc_now
from spoolhouse.operators.dedupe import has_non_null_key, latest_per_key

INGESTED_AT = "ingested_at"

# Order by the database's write counter rather than the client's timestamp. Load time only breaks
# ties, so a re-ingested old version doesn't supersede a newer one.
VERSION_ORDER = ("row_version", INGESTED_AT)


def with_load_time(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add an ``ingested_at`` column, defaulting to the current UTC time."""
    return df.withColumn(INGESTED_AT, literal(load_time or utc_now()))


def get_latest_versions(landing: DataFrame, key: str = "id") -> DataFrame:
    """Return the latest landing row for each non-null key."""
    return latest_per_key(landing.where(has_non_null_key([key])), [key], VERSION_ORDER)
