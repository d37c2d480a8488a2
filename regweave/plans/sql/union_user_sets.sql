-- Searching users plus ad-clicking users, duplicates kept.
SELECT u AS "user" FROM (
  SELECT string_split(rtrim(value, ' '), ' ')[1] AS u FROM log_messages WHERE topic = 'search'
  UNION ALL
  SELECT string_split(rtrim(value, ' '), ' ')[2] AS u FROM log_messages WHERE topic = 'ad_click')
WHERE u IS NOT NULL
