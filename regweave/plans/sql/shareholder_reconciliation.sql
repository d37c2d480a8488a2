-- Shareholder names of each company's latest report and of the registry, with the sides they stand on.
WITH cur AS (SELECT * FROM company WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY updatetime DESC NULLS LAST, id ASC NULLS FIRST, name ASC NULLS FIRST, base ASC NULLS FIRST, actual_capital ASC NULLS FIRST, approved_time ASC NULLS FIRST, business_scope ASC NULLS FIRST, company_org_type ASC NULLS FIRST, company_type ASC NULLS FIRST, flag ASC NULLS FIRST, from_time ASC NULLS FIRST, to_time ASC NULLS FIRST, legal_person_id ASC NULLS FIRST, legal_person_name ASC NULLS FIRST, legal_person_type ASC NULLS FIRST, org_number ASC NULLS FIRST, reg_capital ASC NULLS FIRST, reg_institute ASC NULLS FIRST, reg_location ASC NULLS FIRST, reg_number ASC NULLS FIRST, reg_status ASC NULLS FIRST, source_flag ASC NULLS FIRST, updatetime ASC NULLS FIRST, property1 ASC NULLS FIRST, parent_id ASC NULLS FIRST) = 1),
latest AS (
  SELECT company_id, id AS report_id FROM annual_report WHERE company_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY try_cast(regexp_extract(report_year, '^[0-9]{4}') AS INTEGER) DESC NULLS LAST, id DESC) = 1
),
named AS (
  SELECT l.company_id, s.investor_name AS name, true AS reported FROM latest l JOIN report_shareholder s ON s.annual_report_id = l.report_id
  UNION ALL
  SELECT i.company_id, h.name, false FROM company_investor i JOIN human h ON i.investor_type = 1 AND h.id = i.investor_id
  UNION ALL
  SELECT i.company_id, c.name, false FROM company_investor i JOIN cur c ON i.investor_type = 2 AND c.id = i.investor_id
),
clean AS (SELECT company_id, trim(translate(name, '\''"', ''), ' ') AS name, reported FROM named)
SELECT company_id, name, report_id, bool_or(reported) AS reported, bool_or(NOT reported) AS registered
FROM clean JOIN latest USING (company_id) WHERE name != '' GROUP BY company_id, name, report_id
