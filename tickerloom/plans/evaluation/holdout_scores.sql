-- The usable scores of the hold-out month.
-- uses: usable_scores
SELECT * FROM usable_scores WHERE date BETWEEN DATE '2025-01-31' AND DATE '2025-02-28'
