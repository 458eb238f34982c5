-- Events whose source time is older than an earlier-arrived event of the same source row.
-- Reads the parsed events of events.sql.
SELECT "partition", "offset", table_name, row_key, make_timestamp(CAST(ts * 1000000 AS BIGINT)) AS ts, make_timestamp(CAST(prior_max * 1000000 AS BIGINT)) AS prior_max, CAST(prior_max - ts AS BIGINT) AS behind_seconds FROM (SELECT *, max(ts) OVER (PARTITION BY table_name, row_key ORDER BY "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM (SELECT "partition", "offset", table_name, json_extract_string(data, '$.id') AS row_key, ts FROM a WHERE admitted AND database = (SELECT name FROM names WHERE NOT config) AND table_name IS NOT NULL) WHERE row_key IS NOT NULL AND ts IS NOT NULL) WHERE ts < prior_max
