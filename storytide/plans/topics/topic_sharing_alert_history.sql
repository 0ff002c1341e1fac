-- uses: hit_dimensions, story_keywords, session_span
WITH shares AS (
    SELECT DISTINCT session_id, dim_value AS story_id, visit_day, country, city
    FROM hit_dimensions
    WHERE hit_type = 'SOCIAL' AND dim_index = 7 AND country IS NOT NULL AND city IS NOT NULL
), calendar AS (
    SELECT first_day,
        unnest(generate_series(first_day + 2, last_day, INTERVAL 1 DAY))::DATE AS alert_date
    FROM session_span
), counts AS (
    SELECT alert_date, country, city, token,
        count(*) FILTER (visit_day >= alert_date - 1) AS observed,
        2 * count(*) FILTER (visit_day < alert_date - 1) / (alert_date - first_day - 1) AS expected
    FROM shares JOIN story_keywords USING (story_id) JOIN calendar ON visit_day <= alert_date
    GROUP BY alert_date, first_day, country, city, token
    HAVING observed >= 3
), tested AS (
    SELECT *, greatest(1e-12, CASE WHEN expected > 0 THEN list_sum(list_transform(
        range(observed, observed + 2 * expected::BIGINT + 200),
        lambda n: exp(n * ln(expected) - expected - lgamma(n + 1))
    )) END) AS p_value
    FROM counts
)
SELECT * FROM tested WHERE p_value < 0.01
