-- uses: raw_fields
SELECT f.file_name, f.line, h.text AS column_name, f.text
FROM raw_fields f JOIN raw_fields h ON h.file_name = f.file_name AND h.place = f.place AND h.line = 0
