-- Runs of missing offsets strictly inside each topic partition's range.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM cdc_log),
g AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM g WHERE "offset" - prev > 1
