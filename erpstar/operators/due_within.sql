-- Active tasks due before midnight starting 2026-12-22, overdue included.
WITH -- @include _schedule
SELECT task_id, title, next_due_at, department_name, area_label FROM _due
