-- Jobs and planned minutes per operator and week up to 2027-03-15 08:00.
WITH RECURSIVE -- @include _schedule
, st AS (SELECT task_id, list({'nd': nd, 'nm': nm}) AS steps FROM _steps GROUP BY task_id),
occ AS (
  SELECT n.task_id, st.steps, 1 AS occurrence, n.next_due_at AS due_at
  FROM _next n JOIN st USING (task_id) WHERE n.next_due_at IS NOT NULL
  UNION ALL
  SELECT task_id, steps, occurrence, due_at FROM (
    SELECT task_id, steps, occurrence + 1 AS occurrence, due_at AS prev,
           list_min(list_transform(steps, lambda s: CASE WHEN s.nd IS NULL OR s.nm IS NULL THEN NULL
                                                    WHEN s.nm <> 0 THEN due_at + to_months(s.nm)
                                                    ELSE due_at + to_days(s.nd) END)) AS due_at
    FROM occ WHERE due_at <= TIMESTAMP '2027-03-15 08:00:00')
  WHERE due_at > prev AND due_at <= TIMESTAMP '2027-03-15 08:00:00'
)
SELECT t.responsible_operator_id AS operator_id,
       CAST(date_trunc('week', greatest(due_at, TIMESTAMP '2026-12-15 08:00:00')) AS DATE) AS week_start,
       first_name, last_name, count(*) AS jobs, sum(estimated_minutes) AS planned_minutes,
       count(*) FILTER (estimated_minutes IS NULL) AS unestimated_jobs
FROM occ JOIN maintenance_tasks t ON t.id = occ.task_id LEFT JOIN operators o ON o.id = t.responsible_operator_id
WHERE due_at <= TIMESTAMP '2027-03-15 08:00:00' AND (due_at >= TIMESTAMP '2026-12-15 08:00:00' OR occurrence = 1)
GROUP BY ALL
