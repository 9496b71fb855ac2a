WITH e AS (SELECT * FROM (SELECT DISTINCT * FROM cell_edits)
           QUALIFY row_number() OVER (PARTITION BY book_id, tab, row_no, col_no ORDER BY edit_seq DESC) = 1)
SELECT coalesce(c.book_id, e.book_id) AS book_id, coalesce(c.tab, e.tab) AS tab, coalesce(c.row_no, e.row_no) AS row_no,
       coalesce(c.col_no, e.col_no) AS col_no,
       CASE WHEN e.edit_seq IS NOT NULL THEN e.kind ELSE c.kind END AS kind,
       CASE WHEN e.edit_seq IS NOT NULL THEN e.value ELSE c.value END AS value,
       coalesce(c.number_format, 'General') AS number_format,
       CASE WHEN e.edit_seq IS NOT NULL THEN NULL ELSE c.formula END AS formula,
       coalesce(c.row_span, 1) AS row_span, coalesce(c.col_span, 1) AS col_span
FROM sheet_cells c FULL JOIN e ON c.book_id = e.book_id AND c.tab = e.tab AND c.row_no = e.row_no AND c.col_no = e.col_no
WHERE e.edit_seq IS NULL OR e.value IS NOT NULL
