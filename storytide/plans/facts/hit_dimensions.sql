-- Every custom dimension of every hit of every distinct session.
WITH hits AS (
    SELECT * EXCLUDE (hits), unnest(hits) AS hit, generate_subscripts(hits, 1) AS hit_position
    FROM (SELECT DISTINCT ON (session_id) * FROM web_sessions)
), dimensions AS (
    SELECT *, unnest(hit.custom_dimensions) AS dimension,
        generate_subscripts(hit.custom_dimensions, 1) AS dim_position
    FROM hits
)
SELECT session_id, full_visitor_id, visit_date, visit_start, exported_at,
    strptime(visit_date, '%Y%m%d')::DATE AS visit_day,
    geo_network.country AS country, geo_network.city AS city,
    geo_network.latitude AS latitude, geo_network.longitude AS longitude,
    hit_position::INT AS hit_position, hit.hit_type AS hit_type, hit.hit_ms AS hit_ms,
    dim_position::INT AS dim_position,
    dimension.dim_index AS dim_index, dimension.dim_value AS dim_value
FROM dimensions
