-- Completions and distinct tasks per operator and month.
SELECT e.done_by_operator_id, strftime(e.done_at, '%Y-%m') AS month, any_value(o.first_name) AS first_name,
       any_value(o.last_name) AS last_name, CAST(count(*) AS BIGINT) AS completions,
       CAST(count(DISTINCT e.task_id) AS BIGINT) AS tasks
FROM maintenance_events e LEFT JOIN operators o ON o.id = e.done_by_operator_id
GROUP BY 1, 2
