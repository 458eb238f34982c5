-- Updates whose old image holds an id different from the new image's id.
-- Reads the parsed events of events.sql.
SELECT "partition", "offset", table_name, old_key, new_key FROM (SELECT *, CASE WHEN json_type(doc, '$.old') = 'OBJECT' THEN json_extract_string(doc, '$.old.id') END AS old_key, json_extract_string(data, '$.id') AS new_key FROM a WHERE admitted AND type = 'update') WHERE old_key IS NOT NULL AND (new_key IS NULL OR new_key <> old_key)
