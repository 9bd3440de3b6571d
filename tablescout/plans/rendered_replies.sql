-- Every reply rendered to the chat page's HTML.
SELECT request_id, attempt,
       replace(
         regexp_replace(
           regexp_replace(
             regexp_replace(
               regexp_replace(reply, '(?s)```(?i:sql)(.*?)```', '<pre><code>\1</code></pre>', 'g'),
               '(?s)```(.*?)```', '<pre><code>\1</code></pre>', 'g'),
             '`([^`]+)`', '<code>\1</code>', 'g'),
           '\*\*([^\n\r\x{2028}\x{2029}]+?)\*\*', '<strong>\1</strong>', 'g'),
         chr(10), '<br>') AS html
FROM model_replies WHERE reply IS NOT NULL
