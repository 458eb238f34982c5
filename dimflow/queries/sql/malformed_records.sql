-- Record positions whose value is not a JSON object, with the reason.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM cdc_log
), k AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value::JSON) END AS kind FROM r
)
SELECT "partition", "offset", value,
       CASE WHEN value IS NULL THEN 'null' WHEN kind IS NULL THEN 'not_json' ELSE 'not_object' END AS reason
FROM k
WHERE kind IS DISTINCT FROM 'OBJECT'
