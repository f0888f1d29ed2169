SELECT id, booth_id, voter_id, sir_verified, updated_at,
       (row_number() OVER (ORDER BY updated_at, id))::INT AS row_no
FROM booth_voter
WHERE sir_verified = 1 AND updated_at IS NOT NULL
  AND (updated_at, id) > (TIMESTAMP '2026-07-24 02:30:00', '01KT')
QUALIFY row_no <= 500
