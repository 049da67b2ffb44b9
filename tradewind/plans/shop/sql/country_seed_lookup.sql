-- Browsing traffic per country, with the names that the lookup knows.
SELECT coalesce(country, 'unknown') AS country_code,
       any_value(CASE country WHEN 'US' THEN 'United States' WHEN 'GB' THEN 'United Kingdom'
                              WHEN 'DE' THEN 'Germany' END) AS country_name,
       count(*) AS event_count, count(DISTINCT user_id) AS user_count
FROM behavior_events GROUP BY country_code
