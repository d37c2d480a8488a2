-- Open listings, inspections, penalties and valid pledges per company, equal rows once.
WITH ids AS (SELECT DISTINCT id FROM company WHERE id IS NOT NULL),
a AS (SELECT company_id, count(*) AS n FROM (SELECT DISTINCT * FROM company_abnormal_info)
      WHERE trim(coalesce(remove_date, '')) = '' AND trim(coalesce(remove_department, '')) = '' AND trim(coalesce(remove_reason, '')) = '' GROUP BY 1),
c AS (SELECT company_id, count(*) AS n FROM (SELECT DISTINCT * FROM company_check_info) GROUP BY 1),
p AS (SELECT company_id, count(*) AS n FROM (SELECT DISTINCT * FROM company_punishment_info) GROUP BY 1),
e AS (SELECT company_id, count(*) AS n FROM (SELECT DISTINCT * FROM company_equity_info) WHERE state = '有效' GROUP BY 1)
SELECT ids.id, coalesce(a.n, 0) AS open_listings, coalesce(c.n, 0) AS inspections, coalesce(p.n, 0) AS penalties, coalesce(e.n, 0) AS valid_pledges
FROM ids LEFT JOIN a ON a.company_id = ids.id LEFT JOIN c ON c.company_id = ids.id
LEFT JOIN p ON p.company_id = ids.id LEFT JOIN e ON e.company_id = ids.id
