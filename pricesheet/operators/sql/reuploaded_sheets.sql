-- Sheets whose (file hash, sheet name) was uploaded earlier, with the first such sheet.
SELECT s.sheet_id, f.first_sheet_id, s.file_hash
FROM sheet_files s
JOIN (SELECT file_hash, sheet_name, arg_min(sheet_id, (uploaded_at, sheet_id)) AS first_sheet_id
      FROM sheet_files GROUP BY 1, 2) f USING (file_hash, sheet_name)
WHERE s.sheet_id <> f.first_sheet_id
