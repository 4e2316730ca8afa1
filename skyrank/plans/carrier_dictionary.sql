-- carrier_dictionary: result rows, for DuckDB over the input tables.
SELECT Reporting_Airline, id FROM carrier_dict
