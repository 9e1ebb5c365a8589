-- Due (task, address) pairs held back, with the latest matching notice.
WITH -- @include _schedule
SELECT p.task_id, p.recipient, max(r.sent_at) AS last_sent_at
FROM _pairs p JOIN _recent r ON r.task_id = p.task_id AND r.rk = upper(rtrim(strip_accents(p.recipient)))
GROUP BY p.task_id, p.recipient
