"""The verdict of every page's URL as one DuckDB statement, for comparison."""

URL_VERDICTS = r"""
WITH rules(rule, verdict) AS (
  VALUES ('net/', 'block'), ('example.net/en/', 'allow'), ('example.com/de/', 'block'), ('org/fr/', 'allow')
), rest AS (
  SELECT page_id, CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS r FROM {pages}
), parts AS (
  SELECT page_id, regexp_extract(r, '^[^/?#]*') AS h, regexp_extract(substr(r, length(regexp_extract(r, '^[^/?#]*')) + 1), '^[^?#]*') AS path FROM rest
), named AS (
  SELECT page_id, translate(h, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, path FROM parts
)
SELECT page_id, host, path, fit.rule, coalesce(fit.verdict, 'allow') AS verdict
FROM named LEFT JOIN LATERAL (
  SELECT rule, verdict FROM rules
  WHERE ends_with('.' || host, '.' || split_part(rule, '/', 1)) AND starts_with(path, substr(rule, strpos(rule, '/')))
  ORDER BY length(rule) DESC LIMIT 1
) AS fit ON true
"""
