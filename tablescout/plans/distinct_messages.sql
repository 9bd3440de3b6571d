-- The transcript log with repeated deliveries collapsed.
SELECT DISTINCT * FROM chat_messages
