-- carrier_feature_moments: result rows, for DuckDB over the input tables.
SELECT AirlineId, count(*) AS n, [avg(FlightDate::DOUBLE), avg(AirlineId::DOUBLE), avg(OriginId::DOUBLE), avg(DestId::DOUBLE), avg(AirlineDelay::DOUBLE), avg(NonAirlineDelay::DOUBLE), avg(isDelayed)] AS means,
  [covar_pop(FlightDate::DOUBLE, FlightDate::DOUBLE), covar_pop(FlightDate::DOUBLE, AirlineId::DOUBLE), covar_pop(FlightDate::DOUBLE, OriginId::DOUBLE), covar_pop(FlightDate::DOUBLE, DestId::DOUBLE), covar_pop(FlightDate::DOUBLE, AirlineDelay::DOUBLE), covar_pop(FlightDate::DOUBLE, NonAirlineDelay::DOUBLE), covar_pop(FlightDate::DOUBLE, isDelayed), covar_pop(AirlineId::DOUBLE, FlightDate::DOUBLE), covar_pop(AirlineId::DOUBLE, AirlineId::DOUBLE), covar_pop(AirlineId::DOUBLE, OriginId::DOUBLE), covar_pop(AirlineId::DOUBLE, DestId::DOUBLE), covar_pop(AirlineId::DOUBLE, AirlineDelay::DOUBLE), covar_pop(AirlineId::DOUBLE, NonAirlineDelay::DOUBLE), covar_pop(AirlineId::DOUBLE, isDelayed), covar_pop(OriginId::DOUBLE, FlightDate::DOUBLE), covar_pop(OriginId::DOUBLE, AirlineId::DOUBLE), covar_pop(OriginId::DOUBLE, OriginId::DOUBLE), covar_pop(OriginId::DOUBLE, DestId::DOUBLE), covar_pop(OriginId::DOUBLE, AirlineDelay::DOUBLE), covar_pop(OriginId::DOUBLE, NonAirlineDelay::DOUBLE), covar_pop(OriginId::DOUBLE, isDelayed), covar_pop(DestId::DOUBLE, FlightDate::DOUBLE), covar_pop(DestId::DOUBLE, AirlineId::DOUBLE), covar_pop(DestId::DOUBLE, OriginId::DOUBLE), covar_pop(DestId::DOUBLE, DestId::DOUBLE), covar_pop(DestId::DOUBLE, AirlineDelay::DOUBLE), covar_pop(DestId::DOUBLE, NonAirlineDelay::DOUBLE), covar_pop(DestId::DOUBLE, isDelayed), covar_pop(AirlineDelay::DOUBLE, FlightDate::DOUBLE), covar_pop(AirlineDelay::DOUBLE, AirlineId::DOUBLE), covar_pop(AirlineDelay::DOUBLE, OriginId::DOUBLE), covar_pop(AirlineDelay::DOUBLE, DestId::DOUBLE), covar_pop(AirlineDelay::DOUBLE, AirlineDelay::DOUBLE), covar_pop(AirlineDelay::DOUBLE, NonAirlineDelay::DOUBLE), covar_pop(AirlineDelay::DOUBLE, isDelayed), covar_pop(NonAirlineDelay::DOUBLE, FlightDate::DOUBLE), covar_pop(NonAirlineDelay::DOUBLE, AirlineId::DOUBLE), covar_pop(NonAirlineDelay::DOUBLE, OriginId::DOUBLE), covar_pop(NonAirlineDelay::DOUBLE, DestId::DOUBLE), covar_pop(NonAirlineDelay::DOUBLE, AirlineDelay::DOUBLE), covar_pop(NonAirlineDelay::DOUBLE, NonAirlineDelay::DOUBLE), covar_pop(NonAirlineDelay::DOUBLE, isDelayed), covar_pop(isDelayed, FlightDate::DOUBLE), covar_pop(isDelayed, AirlineId::DOUBLE), covar_pop(isDelayed, OriginId::DOUBLE), covar_pop(isDelayed, DestId::DOUBLE), covar_pop(isDelayed, AirlineDelay::DOUBLE), covar_pop(isDelayed, NonAirlineDelay::DOUBLE), covar_pop(isDelayed, isDelayed)] AS cov
FROM kept WHERE FlightDate < 1483254000
GROUP BY GROUPING SETS ((AirlineId), ())
