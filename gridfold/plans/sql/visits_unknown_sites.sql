SELECT report_id, ingested_at, site_code FROM visit_reports v
WHERE site_code IS NULL OR NOT EXISTS (
  SELECT 1 FROM site_registry s WHERE upper(regexp_replace(s.site_code, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(v.site_code, '^\s+|\s+$', '', 'g')))
