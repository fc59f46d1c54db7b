-- Devices whose first launch day over the whole input is 2026-03-09.
WITH launch AS (
  SELECT value ->> '$.common.mid' AS mid, CAST(value ->> '$.ts' AS BIGINT) AS ts
  FROM app_log
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND length(value ->> '$.common.mid') > 0
    AND regexp_full_match(value ->> '$.ts', '-?[0-9]{1,18}')
    AND json_type(value, '$.start') IS NOT NULL AND json_type(value, '$.start') <> 'NULL'
    AND NOT (json_type(value, '$.start') = 'VARCHAR' AND (value ->> '$.start') = '')
), first_day AS (
  SELECT mid, min(CAST(epoch_ms(ts) AS DATE)) AS d FROM launch GROUP BY mid
)
SELECT DATE '2026-03-09' AS dt, count(*) FILTER (WHERE d = DATE '2026-03-09') AS new_mid FROM first_day
