"""Estimates for sizing extracts, merges and lookback windows, based on fixed-size sketches."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spoolhouse.functions.times import seconds_between, week_start
from spoolhouse.operators.changes import INSTANCE_COLUMN
from spoolhouse.operators.intervals import with_bucket_index
from spoolhouse.operators.versions import INGESTED_AT
from spoolhouse.reports.inputs import load
from spoolhouse.sources.folders import SHOP_TABLES, Tables

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000
# A KLL sketch of this size has a normalized rank error below 0.1%.
_KLL_SIZE = 4_096


def estimate_changed_records(
    changes: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Count rows and estimate distinct records per capture instance, at ``week`` and ``all`` grain.

    The HyperLogLog++ estimate depends only on the set of records, not on order or duplicates.
    """
    weekly = changes.withColumn("week_start", week_start(F.col("commit_time")))
    return (
        weekly.groupingSets(
            [[INSTANCE_COLUMN, "week_start"], [INSTANCE_COLUMN]],
            INSTANCE_COLUMN,
            "week_start",
        )
        .agg(
            F.when(F.grouping("week_start") == 1, "all")
            .otherwise("week")
            .alias("grain"),
            F.count("*").alias("row_count"),
            F.approx_count_distinct("record_id", relative_error).alias(
                "approx_records"
            ),
        )
        .select("grain", INSTANCE_COLUMN, "week_start", "row_count", "approx_records")
    )


def approx_distinct_keys(spark: SparkSession, folder: Tables) -> DataFrame:
    """Estimate the number of records in a weekly or full merge of each accounting table."""
    return estimate_changed_records(load(spark, folder, "cdc_changes"))


def summarize_ingest_lag(landing: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of ingestion lag per project, in seconds."""
    lag = seconds_between(F.col("modified_dt"), F.col(INGESTED_AT))
    percentiles = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}
    quantiles = F.percentile_approx(
        "lag", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        landing.where(F.isnotnull("modified_dt"))
        .select("project_id", lag.alias("lag"))
        .groupBy("project_id")
        .agg(
            F.count("*").alias("row_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(percentiles)],
            F.max("lag").alias("max_lag"),
        )
    )


def approx_ingest_lag(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report ingestion lag for part updates, to set freshness targets and the lookback window."""
    return summarize_ingest_lag(load(spark, folder, "raw_parts"))


def find_hot_keys(df: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Return the keys with at least ``share`` of the rows, with ``key_rows`` and ``total_rows``.

    A frequent-items sketch yields at most ``2 / share`` candidates, with no false negatives. They
    are broadcast and counted exactly, so the remaining keys are never shuffled.
    """
    keys_df = df.select(F.struct(*keys).alias("key"))
    sketch = keys_df.select(F.xxhash64("key").alias("hash")).freqItems(
        ["hash"], share / 2
    )
    candidates = sketch.select(F.explode("hash_freqItems").alias("suspect"))
    return (
        keys_df.join(
            F.broadcast(candidates), F.xxhash64("key") == F.col("suspect"), "left"
        )
        .groupBy(F.when(F.isnotnull("suspect"), F.col("key")).alias("key"))
        .agg(F.count("*").alias("key_rows"))
        .withColumn("total_rows", F.sum("key_rows").over(Window.partitionBy()))
        .where(F.isnotnull("key") & (F.col("key_rows") / F.col("total_rows") >= share))
        .select("key.*", "key_rows", "total_rows")
    )


def cdc_hot_records(spark: SparkSession, folder: Tables) -> DataFrame:
    """Report records with at least 0.5% of the change feed, which would skew an unsalted join."""
    hot_keys = find_hot_keys(
        load(spark, folder, "cdc_changes"), [INSTANCE_COLUMN, "record_id"], share=0.005
    )
    return hot_keys.withColumnRenamed("key_rows", "approx_rows")


def compute_key_ranges(
    tables: Mapping[str, DataFrame], num_ranges: int = 16
) -> DataFrame:
    """Split each table's unique ``id`` into ``num_ranges`` consecutive ranges of similar size.

    One scan sketches the ids as integers, so large ids don't lose precision, and a second counts
    each range exactly. The sketch is randomised: for tables that exceed its size, the split points
    may differ slightly between runs. The broadcast side has only one row per table.
    """
    ids = reduce(
        DataFrame.union,
        [
            df.select(F.lit(name).alias("table_name"), "id")
            for name, df in tables.items()
        ],
    )
    # Quantiles are upper bounds, so reverse the id order with bitwise NOT to get lower bounds.
    key = F.col("id")
    ranks = F.lit([i / num_ranges for i in range(1, num_ranges + 1)])
    sketch = F.kll_sketch_agg_bigint(F.bitwise_not(key), _KLL_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(sketch, ranks)
    lower_bounds = F.sort_array(
        F.transform(quantiles, lambda quantile: F.bitwise_not(quantile))
    )
    split_points = ids.groupBy("table_name").agg(lower_bounds.alias("starts"))
    ids_with_bounds = ids.join(F.broadcast(split_points), "table_name")
    range_window = Window.partitionBy("table_name").orderBy("low_id")
    return (
        with_bucket_index(ids_with_bounds, "place", key, F.col("starts"), num_ranges)
        .groupBy("table_name", "place")
        .agg(
            F.min(key).alias("low_id"),
            F.max(key).alias("high_id"),
            F.count("*").alias("row_count"),
        )
        .withColumn("range_no", F.row_number().over(range_window))
        .select("table_name", "range_no", "low_id", "high_id", "row_count")
    )


def extract_split_points(spark: SparkSession, folder: Tables) -> DataFrame:
    """Compute key ranges for reading each shop table over 16 parallel connections."""
    return compute_key_ranges(
        {name: load(spark, folder, name) for name in SHOP_TABLES.values()}
    )
