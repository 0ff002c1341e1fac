-- uses: topic_reading_alert
SELECT country, city, token, observed, expected, p_value FROM topic_reading_alert WHERE alert
