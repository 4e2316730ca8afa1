-- distinct_carriers: result rows, for DuckDB over the input tables.
SELECT DISTINCT Reporting_Airline FROM flight_records WHERE Reporting_Airline IS NOT NULL
