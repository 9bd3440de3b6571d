-- User messages with angle brackets escaped.
SELECT DISTINCT conv_id, turn, replace(replace(content, '<', '&lt;'), '>', '&gt;') AS html
FROM chat_messages WHERE role = 'user'
