-- Changed companies with at least one annual report, with report ids and years.
WITH roots AS (SELECT DISTINCT id FROM company_increment WHERE id IS NOT NULL)
SELECT r.id, count(*) AS reports, list_sort(list(a.id)) AS report_ids,
       list_sort(list(a.report_year), 'ASC', 'NULLS FIRST') AS years
FROM roots r JOIN annual_report a ON a.company_id = r.id GROUP BY r.id
