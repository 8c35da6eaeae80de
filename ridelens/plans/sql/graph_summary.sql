WITH flagged AS (
  SELECT t.pickup_location AS src, t.dropoff_location AS dst,
         t.pickup_location IN (SELECT LocationID FROM zone_lookup)
           AND t.dropoff_location IN (SELECT LocationID FROM zone_lookup) AS matched
  FROM trip_records t),
touched AS (
  SELECT src AS id FROM flagged WHERE matched
  UNION SELECT dst FROM flagged WHERE matched)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM zone_lookup) AS vertex_count,
  (SELECT CAST(count(*) AS BIGINT) FROM flagged) AS edge_count,
  (SELECT CAST(count(*) AS BIGINT) FROM flagged WHERE NOT coalesce(matched, false)) AS dangling_edge_count,
  (SELECT CAST(count(*) AS BIGINT) FROM flagged WHERE matched AND src = dst) AS self_loop_count,
  (SELECT CAST(count(*) AS BIGINT) FROM zone_lookup WHERE LocationID NOT IN (SELECT id FROM touched)) AS isolated_vertex_count,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT LocationID FROM zone_lookup GROUP BY 1 HAVING count(*) > 1)) AS duplicate_id_count
