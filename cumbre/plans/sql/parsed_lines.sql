-- Logger lines with their time parsed: `fmt` says which form matched, `ts` is
-- set only for lines on the 15-minute grid, `time_status` gives the verdict.
WITH t AS (
  SELECT *, trim("TIMESTAMP") AS _t FROM logger_rows
), f AS (
  SELECT *,
    CASE WHEN regexp_matches(_t, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$') THEN 'us'
         WHEN regexp_matches(_t, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?$') THEN 'iso' END AS fmt
  FROM t
), p AS (
  SELECT *,
    CASE fmt WHEN 'us' THEN try_cast(regexp_extract(_t, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$', 3) AS INT)
             WHEN 'iso' THEN try_cast(regexp_extract(_t, '^(\d{4})-', 1) AS INT) END AS yy,
    CASE fmt WHEN 'us' THEN try_cast(regexp_extract(_t, '^(\d{1,2})/', 1) AS INT)
             WHEN 'iso' THEN try_cast(regexp_extract(_t, '^\d{4}-(\d{2})-', 1) AS INT) END AS mo,
    CASE fmt WHEN 'us' THEN try_cast(regexp_extract(_t, '^\d{1,2}/(\d{1,2})/', 1) AS INT)
             WHEN 'iso' THEN try_cast(regexp_extract(_t, '^\d{4}-\d{2}-(\d{2})', 1) AS INT) END AS dd,
    CASE fmt WHEN 'us' THEN try_cast(regexp_extract(_t, ' (\d{1,2}):', 1) AS INT)
             WHEN 'iso' THEN try_cast(regexp_extract(_t, 'T(\d{2}):', 1) AS INT) END AS hh,
    CASE fmt WHEN 'us' THEN try_cast(regexp_extract(_t, ':(\d{2})$', 1) AS INT)
             WHEN 'iso' THEN try_cast(regexp_extract(_t, 'T\d{2}:(\d{2})', 1) AS INT) END AS mi,
    CASE fmt WHEN 'us' THEN 0.0
             WHEN 'iso' THEN try_cast(regexp_extract(_t, 'T\d{2}:\d{2}:(\d{2}(\.\d+)?)$', 1) AS DOUBLE) END AS ss
  FROM f
), v AS (
  SELECT *, try(make_timestamp(yy, mo, dd, hh, mi, 0.0)) AS _ts FROM p
)
SELECT * EXCLUDE (_t, fmt, yy, mo, dd, hh, mi, ss, _ts),
  CASE WHEN _ts IS NULL OR ss >= 60 THEN 'bad_time'
       WHEN mi % 15 <> 0 OR ss <> 0 THEN 'off_grid' ELSE 'ok' END AS time_status,
  CASE WHEN _ts IS NOT NULL AND ss < 60 AND mi % 15 = 0 AND ss = 0 THEN _ts END AS ts
FROM v
