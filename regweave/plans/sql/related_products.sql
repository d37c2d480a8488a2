-- For each product, the five others that share the most of its audience.
WITH clicks AS (
  SELECT DISTINCT f[1] AS u, f[2] AS product FROM (
    SELECT string_split(rtrim(value, ' '), ' ') AS f FROM log_messages WHERE topic = 'product_click')
  WHERE f[1] IS NOT NULL AND f[2] IS NOT NULL),
sizes AS (SELECT product, count(*) AS n FROM clicks GROUP BY product),
pairs AS (SELECT a.product, b.product AS related, count(*) AS users
          FROM clicks a JOIN clicks b ON a.u = b.u AND a.product <> b.product GROUP BY ALL),
scored AS (SELECT p.*, users / (s.n + r.n - users) AS score
           FROM pairs p JOIN sizes s ON s.product = p.product JOIN sizes r ON r.product = p.related)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY score DESC, related) AS rank, related, users, score
FROM scored QUALIFY rank <= 5
