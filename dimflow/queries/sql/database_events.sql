-- Parsed events of the business or the configuration database (exact match).
-- Reads the parsed events of events.sql.
SELECT "partition", "offset", database, table_name FROM a WHERE parsed AND database IN (SELECT name FROM names)
