-- Schema-change statements: types starting with table- or database-.
-- Reads the parsed events of events.sql.
SELECT "partition", "offset", database, table_name, type, CASE WHEN json_type(doc, '$.sql') = 'VARCHAR' THEN json_extract_string(doc, '$.sql') END AS sql, make_timestamp(CAST(ts * 1000000 AS BIGINT)) AS ts FROM a WHERE parsed AND (starts_with(type, 'table-') OR starts_with(type, 'database-'))
