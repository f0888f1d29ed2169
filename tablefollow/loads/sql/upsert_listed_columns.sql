WITH changes AS (
    SELECT id, sir_verified, sir_verified_by, sir_mobile_number, sir_status, updated_at
    FROM booth_voter_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, change_id DESC) = 1)
SELECT * FROM booth_voter_dest ANTI JOIN changes USING (id)
UNION ALL BY NAME
SELECT changes.*,
       dest.* EXCLUDE (id, sir_verified, sir_verified_by, sir_mobile_number, sir_status, updated_at)
FROM changes JOIN booth_voter_dest dest USING (id)
UNION ALL BY NAME
SELECT *, 0 AS form_submitted_to_blo, 0 AS blo_digitized, 0 AS positive,
       0::TINYINT AS is_enumiration_form_submitted, TIMESTAMP '2026-08-17' AS created_at
FROM changes ANTI JOIN booth_voter_dest USING (id)
