-- airport_code_union: result rows, for DuckDB over the input tables.
SELECT Origin FROM airport_dict
