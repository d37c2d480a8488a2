-- Per invested company: distinct investors, rows and the exact total amount.
SELECT company_id,
       count(DISTINCT CASE WHEN investor_id IS NOT NULL
                      THEN coalesce(CAST(investor_type AS VARCHAR), '<null>') || ':' || CAST(investor_id AS VARCHAR) END) AS investors,
       count(*) AS rows,
       CAST(sum(amount) AS DECIMAL(38, 6)) AS total_amount
FROM company_investor WHERE company_id IS NOT NULL GROUP BY company_id
