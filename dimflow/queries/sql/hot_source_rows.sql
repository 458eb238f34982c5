-- The ten most changed source rows of the business database, with their share.
-- Reads the parsed events of events.sql.
SELECT CAST(row_number() OVER (ORDER BY events DESC, table_name, row_key) AS INTEGER) AS rank, table_name, row_key, events, events / total AS share FROM (SELECT table_name, row_key, count(*) AS events, sum(count(*)) OVER () AS total FROM (SELECT table_name, json_extract_string(data, '$.id') AS row_key FROM a WHERE admitted AND database = (SELECT name FROM names WHERE NOT config) AND table_name IS DISTINCT FROM 'table_process_dim') WHERE row_key IS NOT NULL GROUP BY table_name, row_key) ORDER BY events DESC, table_name, row_key LIMIT 10
