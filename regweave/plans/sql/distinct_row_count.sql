-- Total and distinct whole rows of the staff table.
SELECT (SELECT count(*) FROM company_staff) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM company_staff)) AS distinct_rows
