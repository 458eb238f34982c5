-- Records at or after the start offset of their topic partition.
SELECT DISTINCT c.key, c.value, c.topic, c."partition", c."offset", c."timestamp"
FROM cdc_log c JOIN start_offsets s ON c.topic = s.topic AND c."partition" = s."partition"
WHERE c."offset" >= s."offset"
