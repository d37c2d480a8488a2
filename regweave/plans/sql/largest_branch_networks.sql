-- The ten parents with the most direct branches among current company rows.
WITH cur AS (SELECT * FROM company WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY updatetime DESC NULLS LAST, id ASC NULLS FIRST, name ASC NULLS FIRST, base ASC NULLS FIRST, actual_capital ASC NULLS FIRST, approved_time ASC NULLS FIRST, business_scope ASC NULLS FIRST, company_org_type ASC NULLS FIRST, company_type ASC NULLS FIRST, flag ASC NULLS FIRST, from_time ASC NULLS FIRST, to_time ASC NULLS FIRST, legal_person_id ASC NULLS FIRST, legal_person_name ASC NULLS FIRST, legal_person_type ASC NULLS FIRST, org_number ASC NULLS FIRST, reg_capital ASC NULLS FIRST, reg_institute ASC NULLS FIRST, reg_location ASC NULLS FIRST, reg_number ASC NULLS FIRST, reg_status ASC NULLS FIRST, source_flag ASC NULLS FIRST, updatetime ASC NULLS FIRST, property1 ASC NULLS FIRST, parent_id ASC NULLS FIRST) = 1),
br AS (SELECT parent_id, count(*) AS branches FROM cur
       WHERE parent_id <> 0 AND parent_id IS NOT NULL GROUP BY parent_id),
best AS (SELECT *, CAST(row_number() OVER (ORDER BY branches DESC, parent_id) AS INTEGER) AS rank
         FROM br QUALIFY rank <= 10)
SELECT b.rank, b.parent_id, c.name, b.branches FROM best b LEFT JOIN cur c ON c.id = b.parent_id
