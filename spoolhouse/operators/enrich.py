"""Enrich parts with factored diameter inches (FDI) from the size and wall-thickness lookups."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolhouse.functions.factors import factored_inches, material_factor, nominal_size
from spoolhouse.operators.intervals import IntervalLookup, find_overlaps, range_join
from spoolhouse.operators.joins import lookup_join
from spoolhouse.operators.normalize import missing_columns
from spoolhouse.sources.folders import Tables, read_tables

logger = logging.getLogger(__name__)

FDI = "factored_diameter_inch"
FDI_INPUTS = ("outside_diameter", "part_material_thickness", "material_group")


def parse_sizes(nps_sizes: DataFrame) -> DataFrame:
    """Parse the size lookup into ``(od_in, nps_numeric)``. Unparseable sizes become null."""
    return nps_sizes.select("od_in", nominal_size(F.col("nps")).alias("nps_numeric"))


class FactorLookups:
    """Manually maintained lookups: ``(od_in, nps)`` and ``(wall_min_in, wall_max_in, wall_factor)``."""

    def __init__(self, nps_sizes: DataFrame, wall_factors: DataFrame):
        self.sizes = parse_sizes(nps_sizes)
        self.bands = wall_factors.select(
            "wall_min_in", "wall_max_in", F.col("wall_factor").alias("part_wall_factor")
        )
        self._size = IntervalLookup(self.sizes, "od_in", "od_in", "nps_numeric")
        self._wall = IntervalLookup(
            self.bands, "wall_min_in", "wall_max_in", "part_wall_factor"
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: Tables) -> "FactorLookups":
        return cls(*read_tables(spark, folder, "nps_sizes", "wall_factors"))

    def enrich(self, parts: DataFrame) -> DataFrame:
        """Add the three factors and FDI to each part, using the minimum if several entries match."""
        if not can_enrich(parts):
            return parts
        with_size = self._size.add_result(parts, "outside_diameter")
        return _with_factored_inches(
            self._wall.add_result(with_size, "part_material_thickness")
        )

    def every_match(self, parts: DataFrame) -> DataFrame:
        """Return one row per part, matching size and matching band. Unmatched lookups are null."""
        if not can_enrich(parts):
            return parts
        sizes = self.sizes.distinct().withColumnRenamed("od_in", "outside_diameter")
        with_size = lookup_join(parts, sizes, ["outside_diameter"], "left")
        bounds = ("wall_min_in", "wall_max_in")
        with_band = range_join(
            with_size, "part_material_thickness", self.bands, *bounds, "left"
        )
        return _with_factored_inches(with_band.drop(*bounds))

    @cached_property
    def ambiguities(self) -> list[str]:
        """Warnings for the run log about diameters with multiple sizes and overlapping bands."""
        sizes = self.sizes.dropna().selectExpr(
            "'size'", "od_in", "od_in", "nps_numeric"
        )
        entries = sizes.union(self.bands.selectExpr("'wall'", "*"))
        overlaps = find_overlaps(
            entries.toDF("lookup", "low", "high", "result"), within="lookup"
        )
        return [
            (
                f"diameter {low} has several nominal sizes"
                if lookup == "size"
                else f"wall bands overlap from {low} to {high}"
            )
            for lookup, low, high in sorted(overlaps.collect())
        ]

    @cached_property
    def fingerprint(self) -> str:
        """A hash of both lookups that changes whenever :meth:`enrich` results could change."""
        return f"{self._size.fingerprint()}/{self._wall.fingerprint()}"


def can_enrich(parts: DataFrame) -> bool:
    """Return whether all ``FDI_INPUTS`` columns are present, logging a warning if not."""
    missing = missing_columns(parts, FDI_INPUTS)
    if missing:
        logger.warning(
            "no factored diameter inches: the table lacks %s", ", ".join(missing)
        )
    return not missing


def _with_factored_inches(parts: DataFrame) -> DataFrame:
    factors = map(F.col, ["nps_numeric", "part_wall_factor", "material_factor"])
    return parts.withColumn(
        "material_factor", material_factor(F.col("material_group"))
    ).withColumn(FDI, factored_inches(*factors))
