-- For a history whose last accepted load lies before the run, and whose ledger ends before it.
-- uses: story_fact_load, story_body_load, reconciliation_gate, story_ledger_rebuild, body_words
WITH done AS (SELECT max(job_number) AS last_job FROM topic_log WHERE flag = 1),
pending AS (
    SELECT story_id, body FROM body_history JOIN done ON coalesce(job_number > last_job, true)
    UNION ALL SELECT story_id, body FROM story_body_load
), staged AS (
    SELECT story_id, least(count(DISTINCT token), 6) AS words
    FROM pending JOIN body_words ON body_hash = md5(body)
    WHERE length(token) >= 3 AND NOT on_standard_list AND NOT on_custom_list
    GROUP BY ALL
), counted AS (
    SELECT coalesce(sum(distinct_story_load), 0) + (SELECT count(*) FROM story_body_load)
    FROM body_ledger JOIN done ON coalesce(job_number > last_job, true)
), reloaded AS (
    -- A stored day that is loaded again is contested anew, and its acceptance, if any, lapses.
    SELECT count(*) FILTER (loads = 1) AS newly_contested, count(*) FILTER (loads > 1) AS lapsed
    FROM (
        SELECT count(*) AS loads FROM load_reconciliation SEMI JOIN story_fact_load USING (date_key)
        GROUP BY date_key
    )
), gates(gate_no, checked, violations, accepted) AS (
    SELECT 1, NULL, 0, 0
    UNION ALL SELECT 2, count(*), (count(*) = 0)::INT, 0 FROM story_fact_load
    UNION ALL SELECT 3, checked_rows + (SELECT count(DISTINCT date_key) FROM story_fact_load),
        violations + newly_contested, violations - lapsed FROM reconciliation_gate, reloaded
    UNION ALL SELECT 4, count(*), 0, 0 FROM story_body_load
    UNION ALL SELECT 5, count(*) + 1, count(*) FILTER (story_load_success <> 1),
        count(*) FILTER (story_load_success <> 1) FROM story_ledger_rebuild
    UNION ALL SELECT 6, count(*), (count(*) = 0 OR count(*) <> (FROM counted))::INT, 0 FROM pending
    UNION ALL SELECT 7, (SELECT count(*) FROM staged),
        ((count(*) - (SELECT count(*) FROM staged)) * 200 > count(*))::INT, 0 FROM pending
    UNION ALL SELECT 8, coalesce(sum(words), 0), 0, 0 FROM staged
)
SELECT gate_no, checked::BIGINT AS checked, violations, accepted, violations = accepted AS passed
FROM gates
WHERE gate_no <= ALL (SELECT gate_no FROM gates WHERE violations <> accepted AND gate_no < 7)
