WITH paged AS (
    SELECT id, updated_at, id NOT IN (SELECT id FROM booth_voter_dest) AS is_new,
           (row_number() OVER (ORDER BY updated_at, id) - 1)
               // greatest(500, (count(*) OVER () + 9) // 10) + 1 AS page_no
    FROM {{voter_backlog}}),
cycles AS (SELECT unnest(range(1, coalesce(max(page_no), 0) + 2))::INT AS cycle_no FROM paged)
SELECT cycle_no,
       count(*) FILTER (page_no = cycle_no) AS rows_synced,
       count(*) FILTER (page_no = cycle_no AND is_new) AS rows_inserted,
       coalesce(max(updated_at), TIMESTAMP '2026-07-10') AS last_ts,
       coalesce(last(id ORDER BY updated_at, id), '0') AS last_id,
       (SELECT count(*) FROM booth_voter_dest) + count(*) FILTER (is_new) AS dest_row_count
FROM cycles LEFT JOIN paged ON page_no <= cycle_no
GROUP BY cycle_no
