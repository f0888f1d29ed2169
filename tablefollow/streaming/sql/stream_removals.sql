WITH last_versions AS (
    SELECT * EXCLUDE (source_name, arrived_at),
           bool_or(sir_verified IS DISTINCT FROM 1) OVER (PARTITION BY id) AS was_removed
    FROM booth_voter_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, change_id DESC) = 1)
SELECT * FROM booth_voter_dest ANTI JOIN last_versions USING (id)
UNION ALL BY NAME
SELECT last_versions.* EXCLUDE (was_removed), if(was_removed, NULL, review_note) AS review_note
FROM last_versions LEFT JOIN booth_voter_dest USING (id)
WHERE last_versions.sir_verified = 1
