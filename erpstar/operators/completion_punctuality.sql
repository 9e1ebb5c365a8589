-- Each completion with the due time implied by the previous one and its lateness.
WITH -- @include _schedule
, ev AS (
  SELECT e.id AS event_id, e.task_id, e.done_at,
         lag(e.done_at) OVER (PARTITION BY e.task_id ORDER BY e.done_at, e.id) AS prev
  FROM maintenance_events e
), t AS (SELECT id, created_at FROM maintenance_tasks WHERE active = 1)
SELECT ev.event_id, ev.task_id, ev.done_at,
       min(CASE WHEN s.nd IS NULL OR s.nm IS NULL THEN NULL
                WHEN s.nm <> 0 THEN coalesce(ev.prev, t.created_at) + to_months(s.nm)
                ELSE coalesce(ev.prev, t.created_at) + to_days(s.nd) END) AS due_at,
       CAST(epoch(ev.done_at) - epoch(min(CASE WHEN s.nd IS NULL OR s.nm IS NULL THEN NULL
                WHEN s.nm <> 0 THEN coalesce(ev.prev, t.created_at) + to_months(s.nm)
                ELSE coalesce(ev.prev, t.created_at) + to_days(s.nd) END)) AS BIGINT) AS lateness_seconds
FROM ev JOIN t ON t.id = ev.task_id JOIN _steps s ON s.task_id = ev.task_id
GROUP BY ev.event_id, ev.task_id, ev.done_at
