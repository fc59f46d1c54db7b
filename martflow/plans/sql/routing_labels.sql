-- Target topic and lower-cased operation of every change row of both feeds.
WITH trade AS (
  SELECT value ->> '$.table' AS "table", value ->> '$.type' AS type,
         unnest(CAST(json_extract(value, '$.data') AS JSON[])) AS payload
  FROM trade_binlog
  WHERE json_valid(value) AND json_type(value, '$.data') = 'ARRAY'
), catalog AS (
  SELECT value ->> '$.table' AS "table", value ->> '$.type' AS type
  FROM catalog_binlog
  WHERE json_valid(value) AND json_type(value, '$.data') IS NOT NULL AND json_type(value, '$.data') <> 'NULL'
)
SELECT "table", type, lower(type) AS op, 'ods_' || "table" AS topic FROM trade
UNION ALL
SELECT "table", type, lower(type) AS op, 'ods_' || "table" AS topic FROM catalog
