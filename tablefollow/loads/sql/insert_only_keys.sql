SELECT id, booth_id, sir_verified, updated_at, review_note, false AS is_new FROM booth_voter_dest
UNION ALL
SELECT DISTINCT id, NULL, 0::TINYINT, NULL::TIMESTAMP, NULL, true
FROM booth_voter_feed ANTI JOIN booth_voter_dest USING (id)
