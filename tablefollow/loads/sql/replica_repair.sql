SELECT source.*, review_note,
       CASE WHEN dest.id IS NULL THEN 'inserted'
            WHEN source.id IN {{equal_voter_ids}} THEN 'kept' ELSE 'updated' END AS outcome
FROM booth_voter source LEFT JOIN booth_voter_dest dest ON source.id = dest.id
WHERE source.sir_verified = 1
