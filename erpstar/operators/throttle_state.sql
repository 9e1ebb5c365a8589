-- Latest notice and notice count per task and normalised address.
SELECT task_id, lower(rtrim(recipient_email)) AS recipient, max(sent_at) AS last_sent_at,
       CAST(count(*) AS BIGINT) AS notices
FROM maintenance_notification_log GROUP BY 1, 2
