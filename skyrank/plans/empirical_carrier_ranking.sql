-- empirical_carrier_ranking: result rows, for DuckDB over the input tables.
SELECT Origin, Dest, rank, Reporting_Airline, flights, avg_airline_delay FROM (
  SELECT Origin, Dest, Reporting_Airline, count(*) AS flights, avg(AirlineDelay::DOUBLE) AS avg_airline_delay,
    row_number() OVER (PARTITION BY Origin, Dest ORDER BY avg(AirlineDelay::DOUBLE), Reporting_Airline)::INTEGER AS rank
  FROM kept GROUP BY 1, 2, 3
) WHERE rank <= 3
