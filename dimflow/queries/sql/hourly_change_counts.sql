-- Admitted events per database, table, type and source hour.
-- Reads the parsed events of events.sql.
SELECT database, table_name, type, make_timestamp(CAST(floor(ts / 3600) * 3600 AS BIGINT) * 1000000) AS hour, count(*) AS events FROM a WHERE admitted GROUP BY ALL
