-- Distinct first tokens of click and search lines that are not null, empty or one space.
SELECT DISTINCT split_part(value, ' ', 1) AS "user" FROM log_messages
WHERE topic IN ('product_click', 'search') AND value IS NOT NULL AND value NOT IN ('', ' ')
