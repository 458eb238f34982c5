-- Snapshot replays per database and table: markers, rows and the time range of the rows.
-- Reads the parsed events of events.sql.
SELECT database, table_name, count(*) FILTER (WHERE type = 'bootstrap-start') AS starts, count(*) FILTER (WHERE type = 'bootstrap-complete') AS completes, count(*) FILTER (WHERE type = 'bootstrap-insert') AS inserts, min("timestamp") FILTER (WHERE type = 'bootstrap-insert') AS first_insert, max("timestamp") FILTER (WHERE type = 'bootstrap-insert') AS last_insert FROM a WHERE parsed AND type IN ('bootstrap-start', 'bootstrap-complete', 'bootstrap-insert') GROUP BY database, table_name
