-- The three most searched terms, ties to the smaller term.
WITH t AS (SELECT string_split(rtrim(value, ' '), ' ')[2] AS term FROM log_messages WHERE topic = 'search'),
c AS (SELECT term, count(*) AS searches FROM t WHERE term IS NOT NULL GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY searches DESC, term) AS INTEGER) AS rank, term, searches
FROM c QUALIFY rank <= 3
