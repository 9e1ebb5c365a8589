-- Overdue active tasks per area at 2026-12-15 08:00.
WITH -- @include _schedule
SELECT coalesce(nullif(d.name, ''), nullif(n.area_label, ''), '') AS area,
       CAST(count(*) AS BIGINT) AS overdue_tasks, min(n.next_due_at) AS oldest_due_at,
       CAST(sum(n.estimated_minutes) AS BIGINT) AS planned_minutes
FROM _next n LEFT JOIN departments d ON d.id = n.department_id
WHERE n.next_due_at < TIMESTAMP '2026-12-15 08:00:00'
GROUP BY 1
