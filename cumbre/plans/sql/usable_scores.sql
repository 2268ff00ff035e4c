-- Scored samples with exact repeats counted once and NULL labels or scores dropped.
SELECT DISTINCT * FROM model_scores WHERE label IS NOT NULL AND prob IS NOT NULL
