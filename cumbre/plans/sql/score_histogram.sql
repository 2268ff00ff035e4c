-- Fifty equal bins per group and class from its min to max score, empty bins included.
WITH s AS ({usable_scores}), r AS (
  SELECT model, target, split, label, count(*) AS nn,
    CASE WHEN min(prob) = max(prob) THEN min(prob) - 0.5 ELSE min(prob) END AS lo,
    CASE WHEN min(prob) = max(prob) THEN max(prob) + 0.5 ELSE max(prob) END AS hi
  FROM s GROUP BY ALL
), c AS (
  SELECT s.model, s.target, s.split, s.label,
    greatest(1, least(50, (floor((s.prob - r.lo) / ((r.hi - r.lo) / 50)) + 1) + (s.prob >= r.lo + (floor((s.prob - r.lo) / ((r.hi - r.lo) / 50)) + 1) * ((r.hi - r.lo) / 50))::INT
      - (s.prob < r.lo + ((floor((s.prob - r.lo) / ((r.hi - r.lo) / 50)) + 1) - 1) * ((r.hi - r.lo) / 50))::INT))::INT AS bin, count(*) AS cnt
  FROM s JOIN r USING (model, target, split, label) GROUP BY ALL
)
SELECT r.model, r.target, r.split, r.label, k.bin::INT AS bin,
  r.lo + (k.bin - 1) * ((r.hi - r.lo) / 50) AS bin_lo, r.lo + k.bin * ((r.hi - r.lo) / 50) AS bin_hi,
  coalesce(c.cnt, 0) AS count, coalesce(c.cnt, 0) / (r.nn * ((r.hi - r.lo) / 50)) AS density
FROM r CROSS JOIN range(1, 51) k(bin)
LEFT JOIN c ON c.model = r.model AND c.target = r.target AND c.split = r.split AND c.label = r.label AND c.bin = k.bin
