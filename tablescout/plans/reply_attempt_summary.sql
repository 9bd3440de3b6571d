-- Per request sent to the model: attempts and final outcome.
WITH last AS (
    SELECT request_id, reply, stop_reason, output_tokens FROM model_replies
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC) = 1
),
agg AS (SELECT request_id, COUNT(*) AS attempts, COUNT(error) AS failed_attempts
        FROM model_replies GROUP BY request_id)
SELECT a.request_id, CAST(a.attempts AS INTEGER) AS attempts,
       CAST(a.failed_attempts AS INTEGER) AS failed_attempts,
       l.reply IS NOT NULL AS succeeded, l.stop_reason AS final_stop_reason,
       l.output_tokens AS final_output_tokens
FROM agg a JOIN last l ON l.request_id = a.request_id
