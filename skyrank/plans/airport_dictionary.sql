-- airport_dictionary: result rows, for DuckDB over the input tables.
SELECT Origin, id FROM airport_dict
