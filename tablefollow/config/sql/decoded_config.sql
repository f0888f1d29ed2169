-- The configuration with its lists decoded: empty for no text, null for unreadable text.
WITH parsed AS (
    SELECT *, try_cast(coalesce(nullif(columns_json, ''), '[]') AS JSON) AS c,
              try_cast(coalesce(nullif(filters_json, ''), '[]') AS JSON) AS f
    FROM sync_config)
SELECT * EXCLUDE (c, f),
       if(json_type(c) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(c, '$[*]')),
          c ->> '$[*]', NULL) AS column_list,
       if(json_type(f) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(f, '$[*]')),
          f ->> '$[*]', NULL) AS filter_list
FROM parsed
