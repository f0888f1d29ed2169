-- The relation "polls", with the interval that its table_name and empty_polls lead to.
WITH usable AS (
    SELECT polls.*, if(poll_interval >= 1, poll_interval, 30) AS base,
           if(no_data_threshold >= 0, no_data_threshold, 2) AS threshold,
           if(backoff_multiplier >= 1, backoff_multiplier, 2) AS factor,
           if(max_poll_interval >= 1, max_poll_interval, 600) AS maximum
    FROM polls LEFT JOIN sync_config USING (table_name))
SELECT * EXCLUDE (base, threshold, factor, maximum),
       if(empty_polls < threshold, base,
          least(maximum, base * pow(factor, empty_polls - threshold)))
           ::INT AS interval_seconds
FROM usable
