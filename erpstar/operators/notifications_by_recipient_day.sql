-- Notices per normalised recipient and send day.
SELECT lower(regexp_replace(recipient_email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS recipient,
       CAST(sent_at AS DATE) AS sent_date, CAST(count(*) AS BIGINT) AS notices,
       CAST(count(DISTINCT task_id) AS BIGINT) AS tasks, min(sent_at) AS first_sent_at,
       max(sent_at) AS last_sent_at
FROM maintenance_notification_log GROUP BY 1, 2
