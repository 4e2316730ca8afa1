-- cancellation_model: result rows, for DuckDB over the input tables.
SELECT kind, AirlineId, n, intercept, coefficients, feature_means FROM fitted WHERE kind = 'cancellation'
