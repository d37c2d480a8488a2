-- People holding staff roles in two or more companies.
SELECT s.staff_id, h.name, s.companies, s.roles
FROM (SELECT staff_id, count(DISTINCT company_id) AS companies, count(*) AS roles
      FROM company_staff WHERE staff_id IS NOT NULL AND company_id IS NOT NULL
      GROUP BY staff_id HAVING count(DISTINCT company_id) >= 2) s
LEFT JOIN human h ON h.id = s.staff_id
