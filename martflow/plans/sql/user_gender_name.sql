-- Latest user row per id (source time, partition, offset; deletes ignored) with its gender label.
WITH rows AS (
  SELECT CAST(json_extract(value, '$.data') ->> '$.id' AS VARCHAR) AS id_text,
         json_extract(value, '$.data') ->> '$.gender' AS gender,
         CAST(value ->> '$.ts' AS BIGINT) AS ts, "partition" AS p, "offset" AS o
  FROM catalog_binlog
  WHERE json_valid(value) AND value ->> '$.table' = 'user_info'
    AND lower(value ->> '$.type') <> 'delete'
    AND json_type(value, '$.data') = 'OBJECT' AND length(CAST(json_extract(value, '$.data') AS VARCHAR)) > 2
), typed AS (
  SELECT CAST(id_text AS BIGINT) AS id, gender, ts, p, o FROM rows
  WHERE regexp_full_match(id_text, '-?[0-9]{1,18}')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, p DESC, o DESC) AS rn FROM typed
)
SELECT id, gender, CASE WHEN gender = 'F' THEN 'female' ELSE 'male' END AS gender_name FROM ranked WHERE rn = 1
