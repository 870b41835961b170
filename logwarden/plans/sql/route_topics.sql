-- Shipped records routed to the topic each names.
SELECT topic, record_id, value FROM web_access WHERE topic IS NOT NULL
UNION ALL
SELECT topic, record_id, value FROM db_log WHERE topic IS NOT NULL
