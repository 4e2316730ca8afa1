-- deduplicate_deliveries: result rows, for DuckDB over the input tables.
SELECT DISTINCT f.* FROM flight_records f
JOIN (
  SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest, CRSDepTime, max(source_file) AS latest
  FROM flight_records GROUP BY ALL
) l ON f.FlightDate IS NOT DISTINCT FROM l.FlightDate AND f.Reporting_Airline IS NOT DISTINCT FROM l.Reporting_Airline
  AND f.Flight_Number_Reporting_Airline IS NOT DISTINCT FROM l.Flight_Number_Reporting_Airline
  AND f.Origin IS NOT DISTINCT FROM l.Origin AND f.Dest IS NOT DISTINCT FROM l.Dest
  AND f.CRSDepTime IS NOT DISTINCT FROM l.CRSDepTime AND f.source_file = l.latest
