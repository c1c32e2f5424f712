-- Staging table name of each distinct raw file name in the data dictionary.
SELECT raw_name,
       trim(regexp_replace(lower(CASE WHEN strpos(raw_name, '.') > 0
                                      THEN regexp_extract(raw_name, '^(.*)\.[^.]*$', 1)
                                      ELSE raw_name END), '[^a-z0-9]+', '_', 'g'), '_') AS table_name
FROM (SELECT DISTINCT table_name AS raw_name FROM column_descriptions WHERE table_name IS NOT NULL)
