-- Parsed events whose row image has at least one key.
-- Reads the parsed events of events.sql.
SELECT "partition", "offset", CAST(n_data AS INTEGER) AS n_data FROM a WHERE parsed AND n_data > 0
