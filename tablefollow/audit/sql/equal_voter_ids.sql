SELECT id FROM (
    SELECT * FROM booth_voter INTERSECT SELECT * EXCLUDE (review_note) FROM booth_voter_dest)
