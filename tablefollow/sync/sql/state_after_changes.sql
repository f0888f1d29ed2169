-- Rows copied, position and destination counts once the relation "changes" is upserted.
SELECT count(*) AS copied,
       coalesce(max(updated_at), TIMESTAMP '2026-07-10') AS last_ts,
       coalesce(last(id ORDER BY updated_at, id), '0') AS last_id,
       (SELECT count(*) FROM {{upserted_voters}}) AS dest_row_count,
       (SELECT count(*) FROM (
            SELECT * EXCLUDE (review_note) FROM {{upserted_voters}}
            INTERSECT SELECT * FROM booth_voter)) AS rows_in_step
FROM changes
