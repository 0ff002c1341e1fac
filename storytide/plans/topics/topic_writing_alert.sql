-- uses: story_keywords
WITH dated AS (
    SELECT token,
        (SELECT max(published_at)::DATE FROM story_current_version) - published_at::DATE AS age
    FROM story_current_version JOIN story_keywords USING (story_id)
), counts AS (
    SELECT token, count(*) FILTER (age <= 1) AS observed,
        count(*) FILTER (age BETWEEN 2 AND 29) AS baseline, baseline / 14 AS expected
    FROM dated
    GROUP BY token
    HAVING observed >= 1
), tested AS (
    SELECT *, greatest(1e-12, CASE WHEN expected > 0 THEN list_sum(list_transform(
        range(observed, observed + 2 * expected::BIGINT + 200),
        lambda n: exp(n * ln(expected) - expected - lgamma(n + 1))
    )) END) AS p_value
    FROM counts
)
SELECT *, p_value < 0.01 AND observed >= 3 AS alert FROM tested
