-- Notices per month and department that a completion followed within 30 days.
WITH _answers AS (
  SELECT l.sent_at, t.department_id, e.done_at
  FROM maintenance_notification_log l
  ASOF LEFT JOIN (SELECT DISTINCT task_id, done_at FROM maintenance_events) e ON l.task_id = e.task_id AND l.sent_at <= e.done_at
  LEFT JOIN maintenance_tasks t ON l.task_id = t.id
), _days AS (
  SELECT *, CASE WHEN done_at <= sent_at + INTERVAL 30 DAY THEN epoch(done_at - sent_at) / 86400.0 END AS days FROM _answers
)
SELECT strftime(sent_at, '%Y-%m') AS month, department_id, count(*) AS notices, count(days) AS answered, median(days) AS median_days
FROM _days GROUP BY ALL
