-- uses: stored_row_terms
WITH staged AS (
    SELECT * FROM stored_row_terms
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY occurrences DESC, term) <= 6
), pairs AS (
    SELECT job_number, story_id, term, count(*) AS times FROM staged GROUP BY ALL
), jobs AS (
    SELECT job AS job_number,
        (SELECT count(*) FROM body_history WHERE job_number = job) AS input_rows,
        (SELECT coalesce(sum(distinct_story_load), 0) FROM body_ledger WHERE job_number = job)
            ::BIGINT AS ledger_count,
        (SELECT count(DISTINCT story_id) FROM pairs WHERE job_number = job) AS loaded_stories,
        (SELECT count(*) FROM pairs WHERE job_number = job AND times > 1) AS duplicate_pairs
    FROM (SELECT job_number AS job FROM body_history UNION SELECT job_number FROM body_ledger)
)
SELECT job_number, input_rows, ledger_count,
    input_rows = ledger_count AND input_rows <> 0 AS input_passed, loaded_stories,
    (input_rows - loaded_stories) / nullif(input_rows, 0) AS missing_rate,
    coalesce(missing_rate <= 0.005, false) AS missing_passed, duplicate_pairs,
    (input_passed AND missing_passed AND duplicate_pairs = 0)::INT AS flag
FROM jobs
