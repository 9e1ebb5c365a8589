-- Next due time per active task with an active rule.
WITH -- @include _schedule
SELECT task_id, title, next_due_at FROM _next
