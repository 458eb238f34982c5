-- Columns carried by each table's admitted row images: events, nulls, first arrival.
-- Reads the parsed events of events.sql.
SELECT table_name, k AS column_name, count(*) AS events, count(*) FILTER (WHERE json_type(data, '$."' || k || '"') = 'NULL') AS null_events, min("timestamp") AS first_seen FROM (SELECT *, unnest(json_keys(data)) AS k FROM a WHERE admitted AND table_name IS NOT NULL) GROUP BY table_name, k
