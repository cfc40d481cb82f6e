SELECT file_name, upper(regexp_extract(file_name, '^raw_(.*)_[^_]*\.csv$', 1)) AS diana_objetivo
FROM raw_exports
WHERE regexp_extract(file_name, '^raw_(.*)_[^_]*\.csv$', 1) IN (SELECT lower(p.diana_objetivo) FROM panel p)
