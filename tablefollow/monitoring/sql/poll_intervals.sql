WITH spells AS (
    SELECT *, count(*) FILTER (has_rows) OVER (PARTITION BY table_name ORDER BY run_no) AS spell
    FROM {{numbered_runs}}),
polls AS (
    SELECT run_id, table_name, completed_at,
           count(*) FILTER (is_success AND NOT has_rows)
               OVER (PARTITION BY table_name, spell ORDER BY run_no) AS empty_polls
    FROM spells)
SELECT * FROM {{intervals_of_polls}}
