-- Shared part: next due time per active task with an active rule, with
-- the task columns the maintenance reports need (run time 2026-12-15 08:00).
_ld AS (SELECT task_id, max(done_at) AS last_done_at FROM maintenance_events GROUP BY task_id),
_steps AS (
  SELECT task_id,
         CASE kind WHEN 'INTERVAL_DAYS' THEN interval_days WHEN 'WEEKLY' THEN interval_weeks * 7
                   WHEN 'MONTHLY' THEN 0 WHEN 'YEARLY' THEN 0 END AS nd,
         CASE kind WHEN 'MONTHLY' THEN interval_months WHEN 'YEARLY' THEN interval_years * 12
                   WHEN 'INTERVAL_DAYS' THEN 0 WHEN 'WEEKLY' THEN 0 END AS nm
  FROM maintenance_rules WHERE active = 1
),
_next AS (
  SELECT t.id AS task_id, t.title, t.department_id, t.area_label, t.estimated_minutes,
         t.responsible_operator_id,
         min(CASE WHEN s.nd IS NULL OR s.nm IS NULL THEN NULL
                  WHEN s.nm <> 0 THEN coalesce(l.last_done_at, t.created_at) + to_months(s.nm)
                  ELSE coalesce(l.last_done_at, t.created_at) + to_days(s.nd) END) AS next_due_at
  FROM maintenance_tasks t JOIN _steps s ON s.task_id = t.id LEFT JOIN _ld l ON l.task_id = t.id
  WHERE t.active = 1
  GROUP BY ALL
),
_due AS (
  SELECT n.task_id, n.title, n.next_due_at, d.name AS department_name, n.area_label,
         n.responsible_operator_id
  FROM _next n LEFT JOIN departments d ON d.id = n.department_id
  WHERE n.next_due_at IS NOT NULL AND n.next_due_at <= TIMESTAMP '2026-12-22 00:00:00'
),
_recipients AS (
  SELECT t.id AS task_id, regexp_replace(o.email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS email
  FROM maintenance_tasks t JOIN operators o ON o.id = t.responsible_operator_id
  WHERE o.email IS NOT NULL AND regexp_replace(o.email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> ''
),
_pairs AS (
  SELECT d.task_id, r.email AS recipient FROM _due d JOIN _recipients r USING (task_id)
),
_recent AS (
  SELECT task_id, upper(rtrim(strip_accents(recipient_email))) AS rk, sent_at
  FROM maintenance_notification_log WHERE sent_at >= TIMESTAMP '2026-12-08 08:00:00'
)
