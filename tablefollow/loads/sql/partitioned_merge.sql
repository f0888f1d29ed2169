WITH changes AS {{first_voter_page}},
both_states AS (
    SELECT id, created_at, updated_at, false AS is_after FROM booth_voter_dest
    UNION ALL SELECT id, created_at, updated_at, true FROM {{upserted_voters}})
SELECT created_at::DATE AS created_date,
       count(*) FILTER (NOT is_after) AS rows_before,
       count(*) FILTER (is_after) AS rows_after,
       count(*) FILTER (is_after AND in_page) AS rows_written,
       bool_or(in_page) AS is_touched,
       max(updated_at) FILTER (is_after) AS newest_updated_at
FROM (SELECT *, id IN (SELECT id FROM changes) AS in_page FROM both_states)
GROUP BY created_date
