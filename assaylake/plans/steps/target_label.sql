SELECT file_name, upper(nullif(regexp_extract(file_name, '^raw_(.*)_[^_]*\.csv$', 1), '')) AS diana_objetivo
FROM raw_exports
