WITH held AS {{current_source_rows}},
cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (change_id, source_name, arrived_at, updated_at, is_wanted))
                 ::VARCHAR
          FROM held)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))),
conflicts AS (
    SELECT id, list(column_name ORDER BY column_name) AS conflicting_columns
    FROM (SELECT id, column_name FROM cells GROUP BY ALL HAVING count(DISTINCT [cell]) > 1)
    GROUP BY id)
SELECT id, count(*) AS source_count, conflicting_columns,
       last(source_name ORDER BY updated_at NULLS FIRST, change_id) AS newest_source
FROM held JOIN conflicts USING (id)
GROUP BY id, conflicting_columns
