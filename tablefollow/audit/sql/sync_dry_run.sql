SELECT id,
       CASE WHEN count(column_name) = 0 THEN 'insert'
            WHEN bool_or(differs) THEN 'update' ELSE 'unchanged' END AS effect,
       coalesce(list(column_name ORDER BY column_name) FILTER (differs), []) AS changed_columns,
       coalesce(list(column_name ORDER BY column_name) FILTER (differs AND offered IS NULL), [])
           AS nulled_columns,
       count(*) FILTER (column_name = 'updated_at' AND stored > offered) > 0 AS overwrites_newer
FROM {{voter_backlog}} LEFT JOIN {{paired_voter_cells}} USING (id)
GROUP BY id
