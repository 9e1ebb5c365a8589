-- Active tasks that can never fall due.
WITH -- @include _schedule
, per AS (SELECT task_id, count(*) AS n, count(CASE WHEN nd IS NOT NULL AND nm IS NOT NULL THEN 1 END) AS w
          FROM _steps GROUP BY task_id)
SELECT t.id AS task_id, t.title,
       CASE WHEN per.task_id IS NULL THEN 'no_active_rule' ELSE 'no_interval' END AS reason
FROM maintenance_tasks t LEFT JOIN per ON per.task_id = t.id
WHERE t.active = 1 AND (per.task_id IS NULL OR per.w = 0)
