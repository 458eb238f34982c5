-- Per topic partition: distinct records, offset range, next offset, time range.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM cdc_log)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") + 1 AS next_offset, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM r GROUP BY topic, "partition"
