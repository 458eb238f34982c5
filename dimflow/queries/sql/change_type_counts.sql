-- Parsed records per change type and how many of them are admitted.
-- Reads the parsed events of events.sql.
SELECT type, count(*) AS records, count(*) FILTER (WHERE admitted) AS admitted FROM a WHERE parsed GROUP BY type
