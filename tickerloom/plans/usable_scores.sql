-- The logged probabilities that have a label.
-- uses: logged_probabilities
SELECT * FROM logged_probabilities WHERE actual IN (1, -1)
