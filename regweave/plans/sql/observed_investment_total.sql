-- Rows and total amount of the investor table.
SELECT count(*) AS rows_written, CAST(sum(amount) AS DECIMAL(38, 6)) AS total_amount FROM company_investor
