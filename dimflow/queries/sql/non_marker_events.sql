-- Parsed events that are not snapshot start or complete markers.
-- Reads the parsed events of events.sql.
SELECT "partition", "offset", type FROM a WHERE parsed AND type IS DISTINCT FROM 'bootstrap-start' AND type IS DISTINCT FROM 'bootstrap-complete'
