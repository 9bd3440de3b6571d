-- Conversations longer than the ten-message window.
SELECT conv_id, COUNT(*) AS messages, COUNT(*) FILTER (WHERE role = 'user') AS user_messages,
       COUNT(*) FILTER (WHERE reset) AS resets
FROM (SELECT DISTINCT * FROM chat_messages)
GROUP BY conv_id
HAVING COUNT(*) > 10
