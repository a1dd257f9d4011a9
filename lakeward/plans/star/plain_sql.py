"""DuckDB SQL reference implementations of the star schema audits, used to verify test results."""

from lakeward.plans.star.model import DIMENSIONS, TABLES

_UNION_ALL = "\nUNION ALL\n".join
_STATUS = "CASE WHEN {} = 0 THEN 'OK' ELSE 'ECHEC' END AS statut".format

_VOLUMES = _UNION_ALL(f"""SELECT '{t.name}' AS table_name,
               (SELECT count(DISTINCT {t.key}) FROM star_source) AS nb_lignes_source,
               count(DISTINCT pk) AS nb_lignes_dest, count(*) AS nb_rows
        FROM {t.name}""" for t in TABLES)
VOLUME_GAP = f"""
SELECT *, nb_lignes_source - nb_lignes_dest AS ecart, {_STATUS("ecart")} FROM ({_VOLUMES})
"""

MISSING_KEYS = _UNION_ALL(
    f"""SELECT '{t.name}' AS table_name, {t.key} AS business_key, count(*) AS nb_source_rows
        FROM star_source s
        WHERE NOT EXISTS (SELECT 1 FROM {t.name} d WHERE d.{t.key} = s.{t.key})
        GROUP BY {t.key}"""
    for t in TABLES
)

ORPHAN_ROWS = _UNION_ALL(
    f"""SELECT '{t.name}' AS table_name, pk, {t.key} AS business_key
        FROM {t.name} d
        WHERE NOT EXISTS (SELECT 1 FROM star_source s WHERE d.{t.key} = s.{t.key})"""
    for t in TABLES
)

BROKEN_FOREIGN_KEYS = _UNION_ALL(
    f"""SELECT pk, source11, '{t.foreign_key}' AS fk_column, {t.foreign_key} AS fk_value
        FROM dest1
        WHERE {t.foreign_key} IS NOT NULL AND {t.foreign_key} NOT IN (SELECT pk FROM {t.name})"""
    for t in DIMENSIONS
)

DUPLICATE_KEYS = _UNION_ALL(
    f"""SELECT '{t.name}' AS table_name, '{column}' AS column_name, {column} AS key_value,
               count(*) AS nb
        FROM {t.name}
        GROUP BY {column}
        HAVING count(*) > 1"""
    for t in TABLES
    for column in ("pk", t.key)
)

COLUMN_PROFILE = _UNION_ALL(
    rf"""SELECT '{t.name}' AS table_name, '{column}' AS column_name, count(*) AS nb_rows,
                count(*) FILTER ({column} IS NULL) AS nb_null,
                count(*) FILTER (regexp_full_match({column}, '[ \t\r\n]*')) AS nb_blank,
                count(*) FILTER (length({column}) > 255) AS nb_long,
                max(length({column}))::INT AS max_length
         FROM {t.name}"""
    for t in TABLES
    for column in ("pk", t.key, *t.values)
)

LONG_VALUES = _UNION_ALL(
    f"""SELECT '{t.name}' AS table_name, '{column}' AS column_name, pk, {t.key} AS business_key,
               length({column})::INT AS lg
        FROM {t.name}
        WHERE length({column}) > 255"""
    for t in TABLES
    for column in t.attributes
)

DIMENSION_MISMATCHES = _UNION_ALL(
    f"""SELECT row_seq, '{t.name}' AS table_name, pk, {t.key} AS business_key,
               '{column}' AS column_name, s.{column} AS source_value, d.{column} AS stored_value
        FROM star_source s JOIN {t.name} d USING ({t.key})
        WHERE s.{column} IS DISTINCT FROM d.{column}"""
    for t in DIMENSIONS
    for column in t.attributes
)

FACT_MISMATCHES = """
SELECT * FROM (
    SELECT row_seq, f.pk, source11, s.source12 AS source12_source, f.source12 AS source12_dest1,
           s.source12 IS DISTINCT FROM f.source12 AS source12_differs,
           fk_dest2 IS DISTINCT FROM dest2.pk AS fk_dest2_differs,
           fk_dest3 IS DISTINCT FROM dest3.pk AS fk_dest3_differs,
           fk_dest4 IS DISTINCT FROM dest4.pk AS fk_dest4_differs
    FROM star_source s JOIN dest1 f USING (source11)
    JOIN dest2 USING (source21) JOIN dest3 USING (source31) JOIN dest4 USING (source41)
)
WHERE source12_differs OR fk_dest2_differs OR fk_dest3_differs OR fk_dest4_differs
"""

_BROKEN_LINK_COUNTS = _UNION_ALL(
    f"""SELECT 'dest1 - FK {t.name} valides', count(*)
        FROM ({BROKEN_FOREIGN_KEYS}) WHERE fk_column = '{t.foreign_key}'"""
    for t in DIMENSIONS
)
DASHBOARD = f"""
SELECT *, {_STATUS("anomalies")} FROM (
    SELECT 'dest2 - volumétrie' AS test,
           abs(count(DISTINCT source21) - (SELECT count(*) FROM dest2)) AS anomalies
    FROM star_source
    UNION ALL
    SELECT 'dest2 - unicité PK', count(*)
    FROM (SELECT pk FROM dest2 GROUP BY pk HAVING count(*) > 1)
    UNION ALL
    SELECT 'dest2 - PK non NULL', count(*) - count(pk) FROM dest2
    UNION ALL
    {_BROKEN_LINK_COUNTS}
    UNION ALL
    SELECT 'dest1 - exactitude source12', count(*) FILTER (s.source12 IS DISTINCT FROM f.source12)
    FROM star_source s JOIN dest1 f USING (source11)
)
"""

SOURCE_CONFLICTS = _UNION_ALL(
    f"""SELECT batch_no, '{t.name}' AS table_name, {t.key} AS business_key, count(*) AS nb_rows,
               count(DISTINCT [{", ".join([*t.attributes, *(d.key for d in t.dimensions)])}])
                   AS nb_variants,
               max(row_seq) AS last_row_seq
        FROM star_source
        WHERE {t.key} IS NOT NULL
        GROUP BY batch_no, {t.key}
        HAVING nb_variants > 1"""
    for t in TABLES
)

RESOLVED_FOREIGN_KEYS = """
SELECT row_seq, source11, source12,
       min(dest2.pk) AS fk_dest2, min(dest3.pk) AS fk_dest3, min(dest4.pk) AS fk_dest4
FROM star_source
JOIN dest2 USING (source21) JOIN dest3 USING (source31) JOIN dest4 USING (source41)
GROUP BY row_seq, source11, source12
"""
