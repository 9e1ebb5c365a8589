-- Completions and distinct tasks per calendar day of completion.
SELECT CAST(done_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS completions,
       CAST(count(DISTINCT task_id) AS BIGINT) AS tasks
FROM maintenance_events GROUP BY 1
