-- Companies per industry, by each company's smallest category code.
WITH ids AS (SELECT DISTINCT id FROM company WHERE id IS NOT NULL),
codes AS (SELECT company_id, min(category_code) AS code FROM company_category
          WHERE category_code IS NOT NULL GROUP BY company_id),
ind AS (SELECT code, any_value(label) AS label FROM lookup_codes WHERE dict = 'industry' GROUP BY code)
SELECT CASE WHEN c.code IS NULL OR i.code IS NULL THEN '' ELSE i.label END AS industry,
       count(*) AS companies
FROM ids LEFT JOIN codes c ON ids.id = c.company_id LEFT JOIN ind i ON i.code = c.code
GROUP BY 1
