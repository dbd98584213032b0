-- The streamed panel ends up equal to the rebuilt one.
-- uses: merge_market_panel
SELECT * FROM merge_market_panel
