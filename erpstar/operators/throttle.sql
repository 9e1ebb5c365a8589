-- Due (task, address) pairs not notified since 2026-12-08 08:00.
WITH -- @include _schedule
SELECT p.task_id, p.recipient FROM _pairs p
WHERE NOT EXISTS (SELECT 1 FROM _recent r WHERE r.task_id = p.task_id
                  AND r.rk = upper(rtrim(strip_accents(p.recipient))))
