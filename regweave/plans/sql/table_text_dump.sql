-- The category table as bracketed comma-separated lines.
SELECT '[' || coalesce(CAST(company_id AS VARCHAR), 'null') || ',' || coalesce(category_code, 'null') || ']' AS line
FROM company_category
