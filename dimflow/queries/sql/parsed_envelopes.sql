-- Envelope fields of every record position: whether the value is a JSON
-- object, and its database, table and type when they are JSON strings, and
-- the number of keys of its row image (an object, or a string holding one).
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM cdc_log
), j AS (
  SELECT "partition", "offset",
         CASE WHEN json_valid(value) THEN value::JSON END AS doc
  FROM r
), p AS (
  SELECT "partition", "offset", doc, coalesce(json_type(doc) = 'OBJECT', false) AS parsed FROM j
), f AS (
  SELECT *,
         CASE WHEN parsed THEN json_type(doc, '$.data') END AS data_kind,
         CASE WHEN parsed AND json_type(doc, '$.data') = 'VARCHAR' THEN json_extract_string(doc, '$.data') END AS data_text
  FROM p
)
SELECT "partition", "offset", parsed,
       CASE WHEN parsed AND json_type(doc, '$.database') = 'VARCHAR' THEN json_extract_string(doc, '$.database') END AS database,
       CASE WHEN parsed AND json_type(doc, '$.table') = 'VARCHAR' THEN json_extract_string(doc, '$.table') END AS table_name,
       CASE WHEN parsed AND json_type(doc, '$.type') = 'VARCHAR' THEN json_extract_string(doc, '$.type') END AS type,
       CAST(CASE
         WHEN data_kind = 'OBJECT' THEN len(json_keys(doc, '$.data'))
         WHEN data_kind = 'VARCHAR' AND json_valid(data_text) AND json_type(CASE WHEN json_valid(data_text) THEN data_text END::JSON) = 'OBJECT'
           THEN len(json_keys(CASE WHEN json_valid(data_text) THEN data_text END::JSON))
       END AS INTEGER) AS n_data
FROM f
