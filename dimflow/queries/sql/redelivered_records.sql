-- Later copies of a record: the same key and value at another position.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM cdc_log WHERE value IS NOT NULL),
f AS (SELECT *, first_value("partition") OVER w AS first_partition, first_value("offset") OVER w AS first_offset
      FROM r WINDOW w AS (PARTITION BY key, value ORDER BY "partition", "offset"))
SELECT "partition", "offset", first_partition, first_offset FROM f
WHERE ("partition", "offset") <> (first_partition, first_offset)
