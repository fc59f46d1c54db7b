-- Devices of 2026-03-09 by the UTC hour of their first launch that day.
WITH launch AS (
  SELECT value ->> '$.common.mid' AS mid,
         CAST(value ->> '$.ts' AS BIGINT) AS ts, "partition" AS p, "offset" AS o
  FROM app_log
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND length(value ->> '$.common.mid') > 0
    AND regexp_full_match(value ->> '$.ts', '-?[0-9]{1,18}')
    AND json_type(value, '$.start') IS NOT NULL AND json_type(value, '$.start') <> 'NULL'
    AND NOT (json_type(value, '$.start') = 'VARCHAR' AND (value ->> '$.start') = '')
), ranked AS (
  SELECT mid, ts, CAST(epoch_ms(ts) AS DATE) AS log_date,
         row_number() OVER (PARTITION BY CAST(epoch_ms(ts) AS DATE), mid ORDER BY ts, p, o) AS rn
  FROM launch
)
SELECT strftime(epoch_ms(ts), '%H') AS log_hour, count(*) AS dau
FROM ranked
WHERE rn = 1 AND log_date = DATE '2026-03-09'
GROUP BY 1
