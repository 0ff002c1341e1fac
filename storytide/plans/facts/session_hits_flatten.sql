-- uses: hit_dimensions
SELECT session_id, full_visitor_id, visit_date, country, city, latitude, longitude,
    hit_position, hit_type, dim_position, dim_index, dim_value
FROM hit_dimensions
