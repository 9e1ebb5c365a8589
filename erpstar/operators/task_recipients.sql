-- The responsible operator's trimmed address per task.
WITH -- @include _schedule
SELECT task_id, email FROM _recipients
