-- Notices and distinct normalised recipients per send month (exact count).
SELECT strftime(sent_at, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS notices,
       CAST(count(DISTINCT lower(regexp_replace(recipient_email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS DOUBLE) AS recipients
FROM maintenance_notification_log GROUP BY 1
