SELECT *, radius_m / 111132 AS lat_reach, radius_m / (111132 * cos(radians(center_lat))) AS lon_reach
FROM watch_areas
WHERE radius_m > 0 AND abs(center_lat) + lat_reach < 90 AND abs(center_lon) + lon_reach < 180
