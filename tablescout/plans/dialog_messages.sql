-- Distinct messages whose role is exactly user or assistant.
SELECT DISTINCT * FROM chat_messages WHERE role IN ('user', 'assistant')
