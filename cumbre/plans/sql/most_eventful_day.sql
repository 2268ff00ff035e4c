-- Per site, the chosen test day and its score.
SELECT site_id, day, score FROM ({eventful_days})
