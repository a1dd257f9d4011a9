"""DuckDB reference query used by the tests to verify the source checks."""

SOURCE_CHECKS = r"""
WITH counts AS (
    SELECT batch_no, count(*) AS not_empty,
           count(*) FILTER (regexp_full_match(coalesce(code_zone, ''), '[ \t\r\n]*')) AS code_blank,
           count(code_zone) - count(DISTINCT code_zone) AS code_repeated,
           count(*) FILTER (regexp_full_match(coalesce(geom_wkt, ''), '[ \t\r\n]*')) AS wkt_blank
    FROM source_geo
    GROUP BY batch_no
), judged AS (
    SELECT *, (test = 'not_empty') = (valeur > 0) AS passes
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE batch_no) INTO NAME test VALUE valeur)
)
SELECT batch_no, test, valeur, CASE WHEN passes THEN 'OK' ELSE 'ECHEC' END AS statut,
       (count(*) FILTER (NOT passes) OVER (PARTITION BY batch_no))::INT AS nb_failed,
       bool_and(passes) OVER (PARTITION BY batch_no) AS batch_passed
FROM judged
"""
