-- uses: topic_sharing_alert_history
WITH runs AS (
    SELECT *, alert_date
        - (row_number() OVER (PARTITION BY country, city, token ORDER BY alert_date))::INT AS run
    FROM topic_sharing_alert_history
)
SELECT country, city, token, min(alert_date) AS opened_date, count(*)::INT AS alert_days,
    first(alert_date ORDER BY observed DESC, alert_date) AS peak_date,
    max(observed) AS peak_observed,
    first(expected ORDER BY observed DESC, alert_date) AS peak_expected,
    nullif(max(alert_date), (SELECT last_day FROM session_span)) + 1 AS closed_date
FROM runs
GROUP BY country, city, token, run
