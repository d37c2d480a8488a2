-- Category rows failing a check: bad or missing code, or unknown company.
WITH ind AS (SELECT DISTINCT code FROM lookup_codes WHERE dict = 'industry'),
chk AS (
  SELECT c.company_id, c.category_code,
         CASE WHEN c.category_code IS NULL THEN 'null_code'
              WHEN c.category_code IN (SELECT code FROM ind) THEN NULL
              WHEN regexp_replace(c.category_code, '^0+', '') IN (SELECT regexp_replace(code, '^0+', '') FROM ind)
                   THEN 'leading_zero'
              ELSE 'unknown_code' END AS reason,
         (c.company_id IS NULL OR c.company_id NOT IN (SELECT id FROM company WHERE id IS NOT NULL)) AS orphan
  FROM company_category c)
SELECT * FROM chk WHERE reason IS NOT NULL OR orphan
