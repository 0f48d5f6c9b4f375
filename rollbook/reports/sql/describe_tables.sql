-- Every column with its declared type.
SELECT schema_name, table_name, column_name, ordinal_position,
    if(char_len IS NULL, data_type, format('{}({})', data_type, char_len)) AS column_type
FROM catalog_column
