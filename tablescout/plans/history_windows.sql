-- The last ten messages of the segment up to each user message.
WITH m AS (SELECT DISTINCT * FROM chat_messages),
s AS (SELECT *, SUM(CAST(reset AS BIGINT)) OVER (PARTITION BY conv_id ORDER BY turn
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment FROM m),
w AS (SELECT conv_id, turn, role,
             list({'role': role, 'content': content}) OVER (PARTITION BY conv_id, segment ORDER BY turn
                  ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS history
      FROM s)
SELECT conv_id, turn, history FROM w WHERE role = 'user'
