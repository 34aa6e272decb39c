"""The lookup reports in plain SQL."""

from spoolhouse.reports.common_sql import MATERIAL_FACTOR, SIZES, enriched_parts_sql

ENRICH_FACTORED_DIAMETER = f"""
SELECT Id AS id, OutsideDiameter AS outside_diameter,
       PartMaterialThickness AS part_material_thickness, nps_numeric,
       wall_factor AS part_wall_factor, {MATERIAL_FACTOR} AS material_factor,
       CAST(nps_numeric * wall_factor * material_factor AS FLOAT) AS factored_diameter_inch
FROM src_parts
LEFT JOIN (SELECT DISTINCT * FROM ({SIZES})) ON od_in = OutsideDiameter
LEFT JOIN wall_factors ON PartMaterialThickness BETWEEN wall_min_in AND wall_max_in
"""

ENRICHMENT_GAP_REPORT = f"""
SELECT ModelId AS model_id, count(*) AS part_count, count(*) - count(nps_numeric) AS no_size,
       count(*) - count(part_wall_factor) AS no_wall,
       count(*) - count(material_factor) AS no_material,
       count(fdi) AS enriched_count, count(fdi) / count(*) AS coverage
FROM {enriched_parts_sql()} GROUP BY ModelId
"""

PARSE_NOMINAL_SIZES = f"""
SELECT od_in, nps_numeric, count(*) AS entry_count,
       od_in IS NOT NULL AND count(*) OVER (PARTITION BY od_in) > 1 AS is_ambiguous,
       (SELECT count(*) FROM src_parts WHERE OutsideDiameter = od_in) AS part_count
FROM ({SIZES}) GROUP BY od_in, nps_numeric
"""

NEAREST_NOMINAL_SIZE = f"""
SELECT Id AS id, OutsideDiameter AS outside_diameter, od_in, nps_numeric,
       CASE WHEN od_in IS NULL THEN 'none' WHEN od_in = OutsideDiameter THEN 'exact'
            ELSE 'near' END AS match_kind
FROM src_parts LEFT JOIN (SELECT * FROM ({SIZES}) WHERE nps_numeric IS NOT NULL)
    ON abs(OutsideDiameter - od_in) <= 0.005::DOUBLE
QUALIFY row_number() OVER (
    PARTITION BY Id ORDER BY abs(OutsideDiameter - od_in), od_in, nps_numeric) = 1
"""

WALL_BAND_CHECK = """
WITH bands AS MATERIALIZED (
    SELECT row_number() OVER () AS n, wall_min_in AS low, wall_max_in AS high
    FROM wall_factors WHERE wall_min_in <= wall_max_in
), findings AS (
    SELECT 'overlap' AS finding, greatest(a.low, b.low) AS from_in, least(a.high, b.high) AS to_in
    FROM bands a JOIN bands b ON a.n < b.n AND a.low <= b.high AND b.low <= a.high
    UNION
    SELECT 'gap', a.high, min(b.low) FROM bands a JOIN bands b ON b.low > a.high
    WHERE NOT EXISTS (FROM bands c WHERE c.low <= a.high AND c.high > a.high) GROUP BY a.high
    UNION
    SELECT 'invalid', wall_min_in, wall_max_in
    FROM wall_factors WHERE NOT coalesce(wall_min_in <= wall_max_in, false)
)
SELECT *, (SELECT count(*) FROM src_parts WHERE CASE finding
    WHEN 'overlap' THEN PartMaterialThickness BETWEEN from_in AND to_in
    WHEN 'gap' THEN PartMaterialThickness > from_in AND PartMaterialThickness < to_in END
) AS part_count
FROM findings
"""
