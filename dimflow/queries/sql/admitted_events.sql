-- Admitted events: standard JSON objects of the two databases, no markers, non-empty row image.
-- Reads the parsed events of events.sql.
SELECT key, value, topic, "partition", "offset", database, table_name, type FROM a WHERE admitted
