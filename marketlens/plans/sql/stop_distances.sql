WITH v AS (SELECT * FROM delivery_stops WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)),
c AS (SELECT plan_id, avg(latitude) AS clat, avg(longitude) AS clon FROM v GROUP BY 1)
SELECT v.stop_id, v.plan_id,
  2 * 6371 * asin(sqrt(least(1, pow(sin(radians(v.latitude - c.clat) / 2), 2)
     + cos(radians(c.clat)) * cos(radians(v.latitude)) * pow(sin(radians(v.longitude - c.clon) / 2), 2)))) AS km,
  (degrees(atan2(sin(radians(v.longitude - c.clon)) * cos(radians(v.latitude)),
     cos(radians(c.clat)) * sin(radians(v.latitude)) - sin(radians(c.clat)) * cos(radians(v.latitude)) * cos(radians(v.longitude - c.clon)))) + 360) % 360 AS bearing
FROM v JOIN c USING (plan_id)
