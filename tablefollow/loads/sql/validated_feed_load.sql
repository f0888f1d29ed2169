WITH checked AS (
    SELECT *, list_sort(list_filter([
        if(length(id) > 26, 'id', NULL),
        if(length(booth_id) > 26, 'booth_id', NULL),
        if(length(voter_id) > 26, 'voter_id', NULL),
        if(length(kss_id) > 26, 'kss_id', NULL),
        if(length(sir_verified_by) > 200, 'sir_verified_by', NULL),
        if(length(sir_verified_role) > 10, 'sir_verified_role', NULL),
        if(length(sir_caste_category) > 45, 'sir_caste_category', NULL),
        if(length(sir_political_party_id) > 45, 'sir_political_party_id', NULL),
        if(length(sir_caste_id) > 45, 'sir_caste_id', NULL),
        if(length(sir_mobile_number) > 45, 'sir_mobile_number', NULL),
        if(length(sir_latitude) > 45, 'sir_latitude', NULL),
        if(length(sir_longitude) > 45, 'sir_longitude', NULL),
        if(strlen(file_path) > 65535, 'file_path', NULL),
        if(length(sir_status) > 50, 'sir_status', NULL),
        if(created_at IS NULL, 'created_at', NULL)], lambda name: name IS NOT NULL)) AS bad_columns
    FROM {{feed_versions}})
SELECT change_id, id,
       CASE WHEN len(bad_columns) > 0 THEN 'quarantined'
            WHEN row_number() OVER newest_first = 1 THEN 'loaded' ELSE 'superseded' END AS verdict,
       bad_columns
FROM checked
WINDOW newest_first AS (
    PARTITION BY id, bad_columns ORDER BY updated_at DESC NULLS LAST, change_id DESC)
