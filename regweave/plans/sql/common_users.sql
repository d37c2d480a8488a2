-- Users who both searched and clicked ads, each once.
SELECT string_split(rtrim(value, ' '), ' ')[1] AS "user" FROM log_messages WHERE topic = 'search'
INTERSECT
SELECT string_split(rtrim(value, ' '), ' ')[2] FROM log_messages WHERE topic = 'ad_click'
