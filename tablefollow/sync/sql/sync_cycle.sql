WITH changes AS {{first_voter_page}}
SELECT *, id IN (SELECT id FROM changes) AS synced FROM {{upserted_voters}}
