"""DuckDB reference queries used by the tests to cross-check the Web Mercator results."""

MERCATOR_POINTS = """
SELECT val1,
       CASE WHEN on_map THEN 6378137 * radians(longitude) END AS val_geo_x,
       CASE WHEN on_map AND latitude = 0 THEN 0
            WHEN on_map THEN 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) END AS val_geo_y
FROM (SELECT *, abs(longitude) <= 180 AND abs(latitude) < 90 AS on_map FROM geo_points)
"""

MERCATOR_GRID = f"""
SELECT floor(val_geo_x / 1000)::BIGINT AS cell_x, floor(val_geo_y / 1000)::BIGINT AS cell_y,
       count(*) AS nb_points, count(DISTINCT val1) AS nb_labels
FROM ({MERCATOR_POINTS})
WHERE val_geo_x IS NOT NULL
GROUP BY 1, 2
"""
