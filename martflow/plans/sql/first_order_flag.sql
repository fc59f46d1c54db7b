-- Each user's first order: the decodable header with the smallest (create_time, id).
WITH elements AS (
  SELECT lower(value ->> '$.type') AS op, value ->> '$.table' AS tbl,
         unnest(CAST(json_extract(value, '$.data') AS JSON[])) AS payload
  FROM trade_binlog
  WHERE json_valid(value) AND json_type(value, '$.data') = 'ARRAY'
), headers AS (
  SELECT CAST(payload ->> '$.id' AS BIGINT) AS id,
         CAST(payload ->> '$.user_id' AS BIGINT) AS user_id,
         strptime(payload ->> '$.create_time', '%Y-%m-%d %H:%M:%S') AS create_time
  FROM elements
  WHERE tbl = 'order_info' AND op = 'insert' AND length(CAST(payload AS VARCHAR)) > 2
    AND regexp_full_match(payload ->> '$.id', '-?[0-9]{1,18}')
    AND regexp_full_match(payload ->> '$.user_id', '-?[0-9]{1,18}')
    AND regexp_full_match(payload ->> '$.province_id', '-?[0-9]{1,18}')
    AND regexp_full_match(payload ->> '$.final_total_amount', '-?[0-9]{1,16}(\.[0-9]+)?')
    AND regexp_full_match(payload ->> '$.benefit_reduce_amount', '-?[0-9]{1,16}(\.[0-9]+)?')
    AND regexp_full_match(payload ->> '$.original_total_amount', '-?[0-9]{1,16}(\.[0-9]+)?')
    AND regexp_full_match(payload ->> '$.feight_fee', '-?[0-9]{1,16}(\.[0-9]+)?')
    AND try_strptime(payload ->> '$.create_time', '%Y-%m-%d %H:%M:%S') IS NOT NULL
), one AS (
  SELECT DISTINCT id, user_id, create_time FROM headers
)
SELECT id, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) = 1 AS is_first_order
FROM one
