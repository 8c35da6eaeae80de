-- Runs of a zone's on-time pickups with less than 30 minutes from one to the next.
WITH firsts AS (
  SELECT * FROM trip_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
pickups AS (
  SELECT p.LocationID, p.Zone, epoch_us(event_time) AS moment
  FROM firsts JOIN zone_lookup p ON pickup_location = p.LocationID
  WHERE epoch_us(received_at) - epoch_us(event_time) <= 21600000000),
pauses AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY LocationID ORDER BY moment) >= 1800000000, true) AS begins FROM pickups),
spells AS (
  SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY LocationID ORDER BY moment RANGE UNBOUNDED PRECEDING) AS spell FROM pauses)
SELECT LocationID, Zone, make_timestamp(min(moment)) AS spell_start, make_timestamp(max(moment)) AS spell_end, count(*) AS trip_count
FROM spells GROUP BY LocationID, Zone, spell
