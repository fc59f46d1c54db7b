-- Devices of each first-launch day that launch again so many days later.
WITH active AS (
  SELECT DISTINCT CAST(epoch_ms(CAST(value ->> '$.ts' AS BIGINT)) AS DATE) AS log_date, value ->> '$.common.mid' AS mid
  FROM app_log
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND length(value ->> '$.common.mid') > 0
    AND regexp_full_match(value ->> '$.ts', '-?[0-9]{1,18}')
    AND json_type(value, '$.start') IS NOT NULL AND json_type(value, '$.start') <> 'NULL'
    AND NOT (json_type(value, '$.start') = 'VARCHAR' AND (value ->> '$.start') = '')
), cohort AS (
  SELECT mid, min(log_date) AS cohort_date FROM active GROUP BY mid
), size AS (
  SELECT cohort_date, count(*) AS cohort_size FROM cohort GROUP BY cohort_date
)
SELECT cohort_date, log_date - cohort_date AS day_no, cohort_size, count(*) AS active, count(*) / cohort_size AS retention
FROM active JOIN cohort USING (mid) JOIN size USING (cohort_date)
GROUP BY cohort_date, log_date, cohort_size
