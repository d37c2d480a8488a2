-- Every province with every industry.
SELECT p.code AS province_code, p.label AS province, i.code AS industry_code, i.label AS industry
FROM (SELECT * FROM lookup_codes WHERE dict = 'province') p,
     (SELECT * FROM lookup_codes WHERE dict = 'industry') i
