-- The ten investors with stakes in the most distinct companies, named.
WITH inv AS (SELECT investor_type, investor_id, count(DISTINCT company_id) AS companies
             FROM company_investor WHERE investor_type IN (1, 2) AND investor_id IS NOT NULL
             GROUP BY 1, 2),
best AS (SELECT *, CAST(row_number() OVER (ORDER BY companies DESC, investor_type, investor_id) AS INTEGER) AS rank
         FROM inv QUALIFY rank <= 10),
cur AS (SELECT * FROM company WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY updatetime DESC NULLS LAST, id ASC NULLS FIRST, name ASC NULLS FIRST, base ASC NULLS FIRST, actual_capital ASC NULLS FIRST, approved_time ASC NULLS FIRST, business_scope ASC NULLS FIRST, company_org_type ASC NULLS FIRST, company_type ASC NULLS FIRST, flag ASC NULLS FIRST, from_time ASC NULLS FIRST, to_time ASC NULLS FIRST, legal_person_id ASC NULLS FIRST, legal_person_name ASC NULLS FIRST, legal_person_type ASC NULLS FIRST, org_number ASC NULLS FIRST, reg_capital ASC NULLS FIRST, reg_institute ASC NULLS FIRST, reg_location ASC NULLS FIRST, reg_number ASC NULLS FIRST, reg_status ASC NULLS FIRST, source_flag ASC NULLS FIRST, updatetime ASC NULLS FIRST, property1 ASC NULLS FIRST, parent_id ASC NULLS FIRST) = 1)
SELECT b.rank, b.investor_type, b.investor_id,
       CASE WHEN b.investor_type = 1 THEN h.name ELSE c.name END AS name, b.companies
FROM best b LEFT JOIN human h ON b.investor_type = 1 AND h.id = b.investor_id
            LEFT JOIN cur c ON b.investor_type = 2 AND c.id = b.investor_id
