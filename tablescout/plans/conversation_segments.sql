-- Resets at or before each message of its conversation.
SELECT conv_id, turn,
       SUM(CAST(reset AS BIGINT)) OVER (PARTITION BY conv_id ORDER BY turn
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment
FROM (SELECT DISTINCT * FROM chat_messages)
