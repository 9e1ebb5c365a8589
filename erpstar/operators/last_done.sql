-- Latest completion time per task.
SELECT task_id, max(done_at) AS last_done_at FROM maintenance_events GROUP BY task_id
