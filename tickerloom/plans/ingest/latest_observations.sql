-- The one observation that each macro answer offers.
-- uses: macro_entries
SELECT *
FROM macro_entries
QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY date DESC, position) = 1
