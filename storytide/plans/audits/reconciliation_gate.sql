-- uses: load_reconciliation
WITH counts AS (
    SELECT count(*) AS checked_rows, count(*) FILTER (job_success <> 1) AS failed_rows,
        (SELECT count(*) FROM (
            SELECT date_key FROM load_reconciliation GROUP BY date_key HAVING count(*) > 1
        )) AS contested_dates
    FROM load_reconciliation
)
SELECT *, failed_rows + contested_dates AS violations, failed_rows + contested_dates = 0 AS passed
FROM counts
