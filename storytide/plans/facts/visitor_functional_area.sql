-- uses: hit_dimensions
WITH accounts AS (
    SELECT full_visitor_id, visit_date, max(dim_value) AS account_id
    FROM hit_dimensions
    WHERE hit_type = 'PAGE' AND dim_index = 59
    GROUP BY ALL
)
SELECT DISTINCT accounts.*, coalesce(functional_area, 'n/a') AS functional_area
FROM accounts LEFT JOIN reader_areas USING (account_id)
