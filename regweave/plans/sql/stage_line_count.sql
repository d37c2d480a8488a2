-- Records of the change table and its number of company keys.
SELECT count(*) AS records, count(DISTINCT company_id) AS key_groups FROM company_change_info
