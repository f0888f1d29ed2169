WITH changes AS (SELECT id, sir_verified, sir_status, updated_at FROM {{voter_backlog}}),
drained AS (
    SELECT * FROM booth_voter_dest ANTI JOIN changes USING (id)
    UNION ALL BY NAME
    SELECT changes.*, dest.* EXCLUDE (id, sir_verified, sir_status, updated_at)
    FROM changes JOIN booth_voter_dest dest USING (id)
    UNION ALL BY NAME
    SELECT *, 0 AS form_submitted_to_blo, 0 AS blo_digitized, 0 AS positive,
           0::TINYINT AS is_enumiration_form_submitted, TIMESTAMP '2026-08-10' AS created_at
    FROM changes ANTI JOIN booth_voter_dest USING (id))
SELECT drained.* REPLACE (if(source.id IS NULL, drained.booth_id, source.booth_id) AS booth_id,
                          if(source.id IS NULL, drained.positive, source.positive) AS positive)
FROM drained LEFT JOIN booth_voter source ON drained.id = source.id AND source.sir_verified = 1
