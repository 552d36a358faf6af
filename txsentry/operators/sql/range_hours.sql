-- Hours of each stored request's period token; unknown, empty or null gives 24.
SELECT request_id, time_range,
       CAST(CASE lower(rtrim(time_range))
              WHEN '24h' THEN 24 WHEN '3d' THEN 72 WHEN '7d' THEN 168 WHEN '30d' THEN 720
              WHEN '6m' THEN 4320 WHEN '1y' THEN 8760 ELSE 24 END AS INTEGER) AS hours
FROM screen_requests
