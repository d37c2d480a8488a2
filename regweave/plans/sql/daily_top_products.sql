-- The three most clicked products per category and UTC day.
WITH f AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
                  string_split(rtrim(value, ' '), ' ')[3] AS category,
                  string_split(rtrim(value, ' '), ' ')[2] AS product
           FROM log_messages WHERE topic = 'product_click'),
c AS (SELECT day, category, product, count(*) AS clicks FROM f
      WHERE category IS NOT NULL AND product IS NOT NULL GROUP BY ALL)
SELECT day, category,
       CAST(row_number() OVER (PARTITION BY day, category ORDER BY clicks DESC, product) AS INTEGER) AS rank,
       product, clicks
FROM c QUALIFY rank <= 3
