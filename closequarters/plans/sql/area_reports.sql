-- uses: located_reports, usable_areas
SELECT r.*, area_id, center_lat,
  great_circle_m(center_lat, center_lon, lat, lon) <= radius_m AS in_circle
FROM located_reports r
JOIN usable_areas ON abs(lat - center_lat) <= lat_reach AND abs(lon - center_lon) <= lon_reach
