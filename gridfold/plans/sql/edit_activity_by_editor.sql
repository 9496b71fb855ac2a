SELECT lower(regexp_replace(editor, '^\s+|\s+$', '', 'g')) AS editor, CAST(edited_at AS DATE) AS day, count(*) AS n_edits,
       count(DISTINCT (book_id, tab, row_no, col_no)) AS n_cells, count(*) FILTER (WHERE value IS NULL) AS n_clears
FROM (SELECT DISTINCT * FROM cell_edits) GROUP BY 1, 2
