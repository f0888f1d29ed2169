SELECT id, count(*) AS estimated_rows, (SELECT count(*) FROM booth_voter_feed) AS total_rows
FROM booth_voter_feed GROUP BY id HAVING estimated_rows > 0.01 * total_rows
