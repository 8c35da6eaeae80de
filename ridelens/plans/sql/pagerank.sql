-- Tolerance-driven PageRank (reset probability 0.17, tolerance 0.01) as a recursive query:
-- each round carries only the amounts that vertices received; a vertex's rank is the sum
-- of everything it ever received plus its starting 0.17, scaled to sum to the vertex count.
WITH RECURSIVE
v AS (SELECT LocationID AS id FROM zone_lookup),
e AS (SELECT pickup_location AS src, dropoff_location AS dst FROM trip_records
      WHERE pickup_location IN (SELECT id FROM v) AND dropoff_location IN (SELECT id FROM v)),
w AS (SELECT src, dst, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY src) AS share
      FROM e GROUP BY src, dst),
r(step, id, delta) AS (
  SELECT 0, id, CAST(0.17 AS DOUBLE) FROM v
  UNION ALL
  SELECT r.step + 1, w.dst, 0.83 * sum(r.delta * w.share)
  FROM r JOIN w ON r.id = w.src
  WHERE r.delta > 0.01
  GROUP BY r.step + 1, w.dst),
ranks AS (SELECT id, sum(delta) AS rank FROM r GROUP BY id)
SELECT z.LocationID AS id, z.Borough, z.Zone, z.service_zone,
       ranks.rank * (SELECT count(*) FROM v) / (SELECT sum(rank) FROM ranks) AS pagerank
FROM zone_lookup z JOIN ranks ON z.LocationID = ranks.id
