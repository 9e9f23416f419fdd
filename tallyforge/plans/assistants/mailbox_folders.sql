WITH requests AS (
    SELECT DISTINCT request_id, message_id, user_id, command FROM assistant_requests WHERE app = 'mailbox'
), remaining AS (
    SELECT message_id, user_id, sent_at,
           ((is_starred IS TRUE)::INT + count(*) FILTER (command = 'toggle_star')) % 2 = 1 AS starred,
           ((is_deleted IS TRUE)::INT + count(*) FILTER (command = 'toggle_trash')) % 2 = 1 AS deleted
    FROM messages LEFT JOIN requests USING (message_id, user_id)
    WHERE channel = 'email'
    GROUP BY message_id, user_id, sent_at, is_starred, is_deleted
    HAVING count(*) FILTER (command = 'delete_permanent') = 0
), filed AS (
    SELECT *, if(deleted, 'trash', 'inbox') AS folder FROM remaining
    UNION ALL
    SELECT *, 'starred' FROM remaining WHERE starred AND NOT deleted
)
SELECT message_id, folder, user_id,
       row_number() OVER (PARTITION BY user_id, folder ORDER BY sent_at DESC NULLS LAST, message_id DESC) AS position,
       count(*) OVER (PARTITION BY user_id, folder) AS folder_size
FROM filed
