"""Tests that estimates stay within their error bounds and models beat a constant baseline."""

import math
import random
from collections import Counter
from itertools import pairwise
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from spoolhouse.models.material import material_label, predict_materials
from spoolhouse.models.thickness import predict_thicknesses
from spoolhouse.reports import sizing
from spoolhouse.reports.inputs import load
from tests.support import collect_sorted, run_sql

BEFORE_CUTOFF_FILTER = "coalesce(modified_dt < TIMESTAMP_NTZ '2025-06-01', false)"


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    _, exact = run_sql(
        folder,
        """SELECT capture_instance, date_trunc('week', commit_time)::DATE AS week, count(*),
                  count(DISTINCT RecordId)
           FROM cdc_changes
           GROUP BY GROUPING SETS ((capture_instance, week), (capture_instance))""",
    )
    estimates = {
        row[1:3]: row[3:]
        for row in sizing.approx_distinct_keys(spark, folder).collect()
    }
    assert {key: count for key, (count, _) in estimates.items()} == {
        r[:2]: r[2] for r in exact
    }
    errors = [(abs(estimates[row[:2]][1] - row[3]), row[3]) for row in exact]
    assert sum(
        error > max(0.05 * expected, 2) for error, expected in errors
    ) <= 0.05 * len(errors)
    assert all(error <= max(0.15 * expected, 3) for error, expected in errors)


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, folder):
    _, exact = run_sql(
        folder,
        """SELECT ProjectId, list_sort(list((epoch_us(ingested_at) - epoch_us(ModifiedDt)) / 1e6))
           FROM raw_parts WHERE ModifiedDt IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[0]: row[1:] for row in sizing.approx_ingest_lag(spark, folder).collect()
    }
    assert estimates.keys() == dict(exact).keys()
    for project_id, lags in exact:
        row_count, *quantiles, max_lag = estimates[project_id]
        assert (row_count, max_lag) == (len(lags), lags[-1])
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * row_count), 1)
            assert (
                lag in lags[min_rank - 1 : math.ceil((probability + 0.005) * row_count)]
            )


def test_hot_records_are_found_and_counted_exactly(spark, folder):
    _, exact = run_sql(
        folder,
        """SELECT capture_instance, RecordId, count(*) AS n, sum(count(*)) OVER () AS total
           FROM cdc_changes GROUP BY 1, 2 QUALIFY n >= 0.005 * total""",
    )
    assert collect_sorted(sizing.cdc_hot_records(spark, folder)) == sorted(exact)


def test_key_ranges_are_balanced_for_sparse_clustered_and_large_ids(frame):
    rng = random.Random(8)
    tables = {
        f"{size} rows": rng.sample(range(10**6), size)
        for size in (0, 1, 5, 15, 16, 17, 33)
    }
    tables["bursts"] = [*range(2**60, 2**60 + 6000), *range(-(10**9), 10**9, 10**6)]
    dfs = {name: frame(zip(ids), "id long") for name, ids in tables.items()}
    ranges = collect_sorted(sizing.compute_key_ranges(dfs))

    for name, ids in tables.items():
        table_ranges = [row[1:] for row in ranges if row[0] == name]
        assert [range_id for range_id, *_ in table_ranges] == list(
            range(1, min(len(ids), 16) + 1)
        )
        assert all(
            previous[2] < current[1] for previous, current in pairwise(table_ranges)
        )
        assert sum(size for *_, size in table_ranges) == len(ids)
        for _, low, high, size in table_ranges:
            assert size == sum(low <= key <= high for key in ids)
            assert abs(size - len(ids) / 16) <= 0.005 * len(ids) + 2


@pytest.fixture(scope="module")
def parts(spark, data_dir):
    return load(spark, data_dir / "sf0.01", "src_parts")


def test_material_model_beats_majority_class_baseline(parts):
    labels_df = (
        parts.where(BEFORE_CUTOFF_FILTER)
        .select(material_label(F.col("material_group")))
        .dropna()
    )
    [(majority_class, _)] = Counter(row[0] for row in labels_df.collect()).most_common(
        1
    )

    predictions = collect_sorted(predict_materials(parts))
    held_out = [(label, predicted) for _, label, predicted in predictions if label]
    assert len(held_out) >= 200
    error_count = sum(label != predicted for label, predicted in held_out)
    assert error_count <= 0.5 * sum(label != majority_class for label, _ in held_out)

    masked_df = parts.withColumn(
        "material_group",
        F.expr(f"IF({BEFORE_CUTOFF_FILTER}, material_group, 'Copper')"),
    )
    masked_predictions = collect_sorted(
        predict_materials(masked_df.repartition(5)), "id", "predicted"
    )
    assert masked_predictions == [
        (part_id, predicted) for part_id, _, predicted in predictions
    ]


def test_thickness_model_beats_median_baseline(parts):
    label_col = "part_material_thickness"
    baseline = median(
        row[label_col]
        for row in parts.where(f"{BEFORE_CUTOFF_FILTER} AND {label_col} > 0").collect()
    )

    predictions = collect_sorted(predict_thicknesses(parts))
    held_out = [(actual, predicted) for _, actual, predicted in predictions if actual]
    assert len(held_out) >= 200
    mae = fmean(abs(actual - predicted) for actual, predicted in held_out)
    assert mae <= 0.7 * fmean(abs(actual - baseline) for actual, _ in held_out)

    masked_df = parts.withColumn(
        label_col, F.expr(f"IF({BEFORE_CUTOFF_FILTER}, {label_col}, 9)")
    )
    masked_predictions = collect_sorted(
        predict_thicknesses(masked_df.repartition(5)), "id", "predicted_thickness"
    )
    assert masked_predictions == [
        (part_id, predicted) for part_id, _, predicted in predictions
    ]


def test_models_learn_high_cardinality_stock_codes(spark):
    parts_df = spark.range(30_000).selectExpr(
        "id",
        "concat('pipe sku', id % 5000) AS description",
        "'Pipe' AS cad_part_type",
        "2.375D AS outside_diameter",
        "IF(id < 25000, TIMESTAMP_NTZ '2025-01-01', NULL) AS modified_dt",
        "hash(id % 5000) > 0 AS is_heavy",
    )
    material_expr = "IF(is_heavy, 'Carbon Steel', 'Stainless Steel') AS material_group"
    constant_thickness_expr = "0.2D AS part_material_thickness"
    materials_df = predict_materials(
        parts_df.selectExpr("*", material_expr, constant_thickness_expr)
    )
    assert materials_df.where("label = predicted").count() == 5000

    thickness_expr = "IF(is_heavy, 0.4D, 0.1D) AS part_material_thickness"
    thicknesses_df = predict_thicknesses(
        parts_df.selectExpr("*", thickness_expr, "'Steel' AS material_group")
    )
    assert (
        thicknesses_df.where(
            "predicted_thickness / known_thickness BETWEEN 0.8 AND 1.25"
        ).count()
        == 5000
    )


def test_predictions_are_valid_with_little_or_no_training_data(spark, folder):
    parts_df = load(spark, folder, "src_parts")
    for df in (parts_df, parts_df.where(f"NOT {BEFORE_CUTOFF_FILTER}")):
        materials = {row.predicted for row in predict_materials(df).collect()}
        assert materials <= {"carbon", "stainless", "other"}
        assert all(0 < row[2] < math.inf for row in predict_thicknesses(df).collect())
