WITH cells AS {{paired_voter_cells}},
marked AS (
    SELECT *,
           NOT bool_or(differs AND column_name = 'updated_at') OVER (PARTITION BY id) AS is_silent
    FROM cells)
SELECT column_name, count(id) AS compared_rows,
       count(*) FILTER (differs AND offered IS NULL) AS null_at_source,
       count(*) FILTER (differs AND stored IS NULL) AS null_at_dest,
       count(*) FILTER (offered <> stored) AS value_differs,
       count(*) FILTER (differs AND is_silent) AS silent_differences
FROM (DESCRIBE booth_voter) LEFT JOIN marked USING (column_name)
WHERE column_name <> 'id'
GROUP BY column_name
