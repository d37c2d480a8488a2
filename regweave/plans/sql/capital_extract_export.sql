-- Every company row's id and raw capital as parenthesised lines.
SELECT '(' || coalesce(CAST(id AS VARCHAR), 'null') || ',' || coalesce(reg_capital, 'null') || ')' AS line
FROM company
