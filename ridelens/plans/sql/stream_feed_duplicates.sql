SELECT event_id, CAST(count(*) AS BIGINT) AS copies, min(received_at) AS first_received, max(received_at) AS last_received
FROM trip_feed GROUP BY event_id HAVING count(*) > 1
