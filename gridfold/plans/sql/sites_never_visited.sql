SELECT site_id, site_code, region_code FROM site_registry s
WHERE NOT EXISTS (
  SELECT 1 FROM visit_reports v WHERE upper(regexp_replace(s.site_code, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(v.site_code, '^\s+|\s+$', '', 'g')))
