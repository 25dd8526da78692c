SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp"::TIMESTAMP AS "timestamp"
FROM topic_records
