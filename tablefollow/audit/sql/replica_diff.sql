SELECT id,
       CASE WHEN s.id IS NULL THEN 'deleted_at_source'
            WHEN d.id IS NULL THEN if(s.sir_verified = 1, 'missing', NULL)
            WHEN s.sir_verified IS DISTINCT FROM 1 THEN 'left_filter'
            WHEN coalesce(d.updated_at, '-infinity') < s.updated_at THEN 'stale'
            WHEN coalesce(s.updated_at, '-infinity') < d.updated_at THEN 'ahead'
            WHEN s.id NOT IN {{equal_voter_ids}} THEN 'silent_drift' END AS finding,
       s.updated_at AS source_updated_at, d.updated_at AS dest_updated_at,
       id IN (SELECT id FROM {{voter_backlog}}) AS drain_fixes
FROM booth_voter s FULL JOIN booth_voter_dest d USING (id)
WHERE finding IS NOT NULL
