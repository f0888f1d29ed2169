WITH wanted AS (SELECT * FROM booth_voter WHERE sir_verified = 1),
judged AS (
    SELECT booth_id, updated_at,
           CASE WHEN id IN {{equal_voter_ids}} THEN 'equal'
                WHEN id IN (SELECT id FROM booth_voter_dest) THEN 'different'
                ELSE 'missing' END AS state
    FROM wanted
    UNION ALL SELECT booth_id, NULL, 'extra' FROM booth_voter_dest ANTI JOIN wanted USING (id))
SELECT booth_id, count(*) FILTER (state <> 'extra') AS wanted_rows,
       count(*) FILTER (state = 'missing') AS missing_rows,
       count(*) FILTER (state = 'equal') AS equal_rows,
       count(*) FILTER (state = 'different') AS different_rows,
       count(*) FILTER (state = 'extra') AS extra_rows,
       equal_rows / nullif(wanted_rows, 0) AS coverage,
       min(updated_at) FILTER (state <> 'equal') AS oldest_unsynced_at
FROM judged GROUP BY booth_id
