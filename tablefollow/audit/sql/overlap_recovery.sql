SELECT source_name, overlap_seconds, count(*) AS missed_versions,
       count(*) FILTER (behind_seconds <= overlap_seconds) AS recovered_versions,
       recovered_versions / missed_versions AS recovered_share
FROM (SELECT *, unnest([60, 600, 3600, 21600, 86400, 604800])::BIGINT AS overlap_seconds
      FROM {{late_rows_missed}})
GROUP BY source_name, overlap_seconds
