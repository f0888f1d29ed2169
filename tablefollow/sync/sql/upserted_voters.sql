-- The destination after upserting the relation "changes".
SELECT * FROM booth_voter_dest WHERE id NOT IN (SELECT id FROM changes)
UNION ALL BY NAME
SELECT changes.*, review_note FROM changes LEFT JOIN booth_voter_dest USING (id)
