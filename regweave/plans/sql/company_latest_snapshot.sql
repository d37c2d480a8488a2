-- Company table merged with the increment: latest row per id, increment wins ties.
WITH cand AS (SELECT *, 0 AS _inc FROM company UNION ALL SELECT *, 1 AS _inc FROM company_increment)
SELECT * EXCLUDE (_inc) FROM cand WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updatetime DESC NULLS LAST, _inc DESC,
  id ASC NULLS FIRST, name ASC NULLS FIRST, base ASC NULLS FIRST, actual_capital ASC NULLS FIRST, approved_time ASC NULLS FIRST, business_scope ASC NULLS FIRST, company_org_type ASC NULLS FIRST, company_type ASC NULLS FIRST, flag ASC NULLS FIRST, from_time ASC NULLS FIRST, to_time ASC NULLS FIRST, legal_person_id ASC NULLS FIRST, legal_person_name ASC NULLS FIRST, legal_person_type ASC NULLS FIRST, org_number ASC NULLS FIRST, reg_capital ASC NULLS FIRST, reg_institute ASC NULLS FIRST, reg_location ASC NULLS FIRST, reg_number ASC NULLS FIRST, reg_status ASC NULLS FIRST, source_flag ASC NULLS FIRST, updatetime ASC NULLS FIRST, property1 ASC NULLS FIRST, parent_id ASC NULLS FIRST) = 1
