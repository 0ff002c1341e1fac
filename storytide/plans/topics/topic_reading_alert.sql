-- uses: topic_reads, session_span
WITH readers AS (
    SELECT DISTINCT country, city, token, full_visitor_id, visit_date,
        visit_day >= (SELECT last_day - 1 FROM session_span) AS recent
    FROM topic_reads
    WHERE country IS NOT NULL AND city IS NOT NULL
        AND (SELECT last_day - first_day FROM session_span) >= 2
), counts AS (
    SELECT country, city, token, count(*) FILTER (recent) AS observed,
        count(*) FILTER (NOT recent) AS baseline,
        2 * count(*) FILTER (NOT recent) / (SELECT last_day - first_day - 1 FROM session_span)
            AS expected
    FROM readers
    GROUP BY country, city, token
    HAVING observed >= 1
), tested AS (
    SELECT *, greatest(1e-12, CASE WHEN expected > 0 THEN list_sum(list_transform(
        range(observed, observed + 2 * expected::BIGINT + 200),
        lambda n: exp(n * ln(expected) - expected - lgamma(n + 1))
    )) END) AS p_value
    FROM counts
)
SELECT *, p_value < 0.01 AND observed >= 3 AS alert FROM tested
