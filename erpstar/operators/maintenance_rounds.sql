-- Completions of an operator less than 720 minutes apart, as rounds of work.
WITH _next AS (
  SELECT *, coalesce(done_at - lag(done_at) OVER w >= INTERVAL 720 MINUTE, true) AS starts
  FROM maintenance_events WHERE done_by_operator_id IS NOT NULL
  WINDOW w AS (PARTITION BY done_by_operator_id ORDER BY done_at)
), _round AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY done_by_operator_id ORDER BY done_at) AS round FROM _next
)
SELECT done_by_operator_id AS operator_id, min(done_at) AS started_at, max(done_at) AS ended_at,
       count(*) AS completions, count(DISTINCT task_id) AS tasks
FROM _round GROUP BY done_by_operator_id, round
