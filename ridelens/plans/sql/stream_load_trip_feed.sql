-- Each event's first received copy.
SELECT * FROM trip_feed
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
