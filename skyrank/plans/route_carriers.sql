-- route_carriers: result rows, for DuckDB over the input tables.
SELECT Origin, Dest, list_sort(list(DISTINCT Reporting_Airline)) AS carriers, count(*) AS flights
FROM features WHERE FlightDate >= 1483254000 GROUP BY 1, 2
