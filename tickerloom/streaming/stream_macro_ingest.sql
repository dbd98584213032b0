-- The first and the latest fetched value of each observation.
-- uses: macro_entries
SELECT indicator, date,
       first(value ORDER BY fetch_id, position) AS initial_value,
       first(value ORDER BY fetch_id DESC, position) AS latest_value
FROM macro_entries
GROUP BY ALL
