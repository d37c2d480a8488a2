-- Report shareholders flagged by whether their report exists.
SELECT s.annual_report_id, s.investor_name,
       (s.annual_report_id IN (SELECT id FROM annual_report) AND s.annual_report_id IS NOT NULL) AS kept
FROM report_shareholder s
