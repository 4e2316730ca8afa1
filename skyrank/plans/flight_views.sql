-- Shared definitions for the job statements, written for DuckDB over the
-- input tables registered as views under their own names.
-- White space ignored around values: space, tab, line feed, carriage return,
-- form feed, vertical tab.
ws AS (
  SELECT ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) AS chars
),
-- Raw flight rows with the typed twelve columns; raw date text kept.
typed_flights AS (
  SELECT
    f.FlightDate AS FlightDate_text,
    CASE WHEN regexp_matches(trim(f.FlightDate, ws.chars), '^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?$')
      THEN try_cast(
        regexp_extract(trim(f.FlightDate, ws.chars), '^([0-9]{4})', 1) || '-' ||
        lpad(coalesce(nullif(regexp_extract(trim(f.FlightDate, ws.chars), '^[0-9]{4}-([0-9]{1,2})', 1), ''), '1'), 2, '0') || '-' ||
        lpad(coalesce(nullif(regexp_extract(trim(f.FlightDate, ws.chars), '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1'), 2, '0')
        AS DATE)
    END AS FlightDate,
    f.Reporting_Airline,
    f.Origin,
    f.Dest,
    CASE WHEN regexp_matches(trim(f.ArrDelayMinutes, ws.chars), '^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$') THEN try_cast(trim(f.ArrDelayMinutes, ws.chars) AS FLOAT) END AS ArrDelayMinutes,
    CASE WHEN regexp_matches(trim(f.CarrierDelay, ws.chars), '^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$') THEN try_cast(trim(f.CarrierDelay, ws.chars) AS FLOAT) END AS CarrierDelay,
    CASE WHEN regexp_matches(trim(f.WeatherDelay, ws.chars), '^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$') THEN try_cast(trim(f.WeatherDelay, ws.chars) AS FLOAT) END AS WeatherDelay,
    CASE WHEN regexp_matches(trim(f.NASDelay, ws.chars), '^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$') THEN try_cast(trim(f.NASDelay, ws.chars) AS FLOAT) END AS NASDelay,
    CASE WHEN regexp_matches(trim(f.SecurityDelay, ws.chars), '^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$') THEN try_cast(trim(f.SecurityDelay, ws.chars) AS FLOAT) END AS SecurityDelay,
    CASE WHEN regexp_matches(trim(f.LateAircraftDelay, ws.chars), '^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$') THEN try_cast(trim(f.LateAircraftDelay, ws.chars) AS FLOAT) END AS LateAircraftDelay,
    CASE WHEN regexp_matches(trim(f.Cancelled, ws.chars), '^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$') THEN try_cast(trim(f.Cancelled, ws.chars) AS FLOAT) END AS Cancelled,
    f.CancellationCode,
    f.source_file,
    f.Tail_Number,
    f.ArrDelayMinutes AS ArrDelayMinutes_text,
    f.Cancelled AS Cancelled_text,
    f.CarrierDelay AS CarrierDelay_text,
    f.WeatherDelay AS WeatherDelay_text,
    f.NASDelay AS NASDelay_text,
    f.SecurityDelay AS SecurityDelay_text,
    f.LateAircraftDelay AS LateAircraftDelay_text
  FROM flight_records f, ws
),
-- Typed rows with the five causes filled (null or NaN is 0), totals and flag.
measured AS (
  SELECT *,
    CASE WHEN (NOT isnan(AirlineDelay) AND AirlineDelay > 0) OR (NOT isnan(NonAirlineDelay) AND NonAirlineDelay > 0)
      THEN 1.0 ELSE 0.0 END::DOUBLE AS isDelayed
  FROM (
    SELECT *,
      (c_carrier + c_late)::FLOAT AS AirlineDelay,
      (c_weather + c_nas + c_security)::FLOAT AS NonAirlineDelay
    FROM (
      SELECT *,
        coalesce(CASE WHEN isnan(CarrierDelay) THEN 0 ELSE CarrierDelay END, 0)::FLOAT AS c_carrier,
        coalesce(CASE WHEN isnan(WeatherDelay) THEN 0 ELSE WeatherDelay END, 0)::FLOAT AS c_weather,
        coalesce(CASE WHEN isnan(NASDelay) THEN 0 ELSE NASDelay END, 0)::FLOAT AS c_nas,
        coalesce(CASE WHEN isnan(SecurityDelay) THEN 0 ELSE SecurityDelay END, 0)::FLOAT AS c_security,
        coalesce(CASE WHEN isnan(LateAircraftDelay) THEN 0 ELSE LateAircraftDelay END, 0)::FLOAT AS c_late
      FROM typed_flights
    )
  )
),
-- Dense dictionaries over all typed rows, ids in code order.
carrier_dict AS (
  SELECT Reporting_Airline, (row_number() OVER (ORDER BY Reporting_Airline) - 1)::BIGINT AS id
  FROM (SELECT DISTINCT Reporting_Airline FROM flight_records WHERE Reporting_Airline IS NOT NULL)
),
airport_dict AS (
  SELECT Origin, (row_number() OVER (ORDER BY Origin) - 1)::BIGINT AS id
  FROM (SELECT Origin FROM flight_records WHERE Origin IS NOT NULL
        UNION SELECT Dest FROM flight_records WHERE Dest IS NOT NULL)
),
-- The feature table, encoded with the dense dictionaries.
features AS (
  SELECT epoch(timezone('America/Denver', m.FlightDate::TIMESTAMP))::BIGINT AS FlightDate,
    m.Reporting_Airline, c.id AS AirlineId, m.Origin, o.id AS OriginId, m.Dest, d.id AS DestId,
    m.AirlineDelay, m.NonAirlineDelay, m.isDelayed, m.Cancelled
  FROM measured m
  JOIN carrier_dict c ON m.Reporting_Airline = c.Reporting_Airline
  JOIN airport_dict o ON m.Origin = o.Origin
  JOIN airport_dict d ON m.Dest = d.Origin
  WHERE m.FlightDate IS NOT NULL
),
-- The feature table, encoded with the supplied dictionaries.
supplied_features AS (
  SELECT epoch(timezone('America/Denver', m.FlightDate::TIMESTAMP))::BIGINT AS FlightDate,
    m.Reporting_Airline, c.id AS AirlineId, m.Origin, o.id AS OriginId, m.Dest, d.id AS DestId,
    m.AirlineDelay, m.NonAirlineDelay, m.isDelayed
  FROM measured m
  JOIN carrier_codes c ON m.Reporting_Airline = c.Reporting_Airline
  JOIN airport_codes o ON m.Origin = o.Origin
  JOIN airport_codes d ON m.Dest = d.Origin
  WHERE m.FlightDate IS NOT NULL
),
kept AS (
  SELECT * FROM features WHERE Reporting_Airline NOT IN ('US', 'FL', 'YX', 'OH', 'G4')
),
supplied_kept AS (
  SELECT * FROM supplied_features WHERE Reporting_Airline NOT IN ('US', 'FL', 'YX', 'OH', 'G4')
),
-- Distinct requests, parsed.
requests AS (
  SELECT * FROM route_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
),
parsed AS (
  SELECT request_id, requested_at, received_at, travel_day, origin, dest,
    epoch(timezone('America/Denver', travel_day::TIMESTAMP))::BIGINT AS epoch_seconds,
    coalesce(enough AND travel_day IS NOT NULL, false) AS parsed
  FROM (
    SELECT r.*, t.enough,
      CASE WHEN t.enough AND regexp_matches(trim(t.parts[1], ws.chars), '^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?$')
        THEN try_cast(
          regexp_extract(trim(t.parts[1], ws.chars), '^([0-9]{4})', 1) || '-' ||
          lpad(coalesce(nullif(regexp_extract(trim(t.parts[1], ws.chars), '^[0-9]{4}-([0-9]{1,2})', 1), ''), '1'), 2, '0') || '-' ||
          lpad(coalesce(nullif(regexp_extract(trim(t.parts[1], ws.chars), '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1'), 2, '0')
          AS DATE)
      END AS travel_day,
      CASE WHEN t.enough THEN upper(t.parts[2]) END AS origin,
      CASE WHEN t.enough THEN upper(t.parts[3]) END AS dest
    FROM requests r, ws,
      LATERAL (SELECT string_split(r.line, ' ') AS parts,
                      coalesce(r.line IS NOT NULL AND len(string_split(r.line, ' ')) >= 3, false) AS enough) t
  )
),
resolved AS (
  SELECT p.*, o.id AS OriginId, d.id AS DestId,
    CASE WHEN NOT p.parsed THEN 'bad_request'
         WHEN o.id IS NULL OR d.id IS NULL THEN 'unknown_airport'
         ELSE 'ok' END AS status
  FROM parsed p
  LEFT JOIN airport_codes o ON p.origin = o.Origin
  LEFT JOIN airport_codes d ON p.dest = d.Origin
),
-- Stored models, one per kind and carrier.
models AS (
  SELECT * FROM stored_models QUALIFY row_number() OVER (PARTITION BY kind, AirlineId ORDER BY n) = 1
),
candidates AS (
  SELECT DISTINCT AirlineId, false AS is_baseline FROM stored_models WHERE kind = 'amount' AND AirlineId IS NOT NULL
  UNION ALL SELECT 9999999999999::BIGINT, true
),
-- Every request and candidate with the raw scores and the final values.
scored AS (
  SELECT request_id, request_status, AirlineId, is_baseline, amount_score, probability_score,
    CASE WHEN request_status = 'ok' AND amount_score IS NOT NULL AND probability_score IS NOT NULL
      THEN amount_score ELSE 100.0 END AS PredictedDelayAmount,
    CASE WHEN request_status = 'ok' AND amount_score IS NOT NULL AND probability_score IS NOT NULL
      THEN probability_score ELSE 100.0 END AS AirlineChanceOfDelay,
    CASE WHEN request_status <> 'ok' THEN request_status
         WHEN amount_score IS NOT NULL AND probability_score IS NOT NULL THEN 'ok'
         ELSE 'no_model' END AS status
  FROM (
    SELECT r.request_id, r.status AS request_status, c.AirlineId, c.is_baseline,
      CASE WHEN r.status = 'ok' THEN
        am.intercept + am.coefficients[1] * r.epoch_seconds::DOUBLE
          + am.coefficients[2] * (CASE WHEN c.is_baseline THEN am.feature_means[2] ELSE c.AirlineId::DOUBLE END)
          + am.coefficients[3] * r.OriginId::DOUBLE + am.coefficients[4] * r.DestId::DOUBLE
      END AS amount_score,
      CASE WHEN r.status = 'ok' THEN
        pm.intercept + pm.coefficients[1] * r.epoch_seconds::DOUBLE
          + pm.coefficients[2] * pm.AirlineId::DOUBLE
          + pm.coefficients[3] * r.OriginId::DOUBLE + pm.coefficients[4] * r.DestId::DOUBLE
      END AS probability_score
    FROM resolved r
    CROSS JOIN candidates c
    LEFT JOIN models am ON (am.kind = 'amount' AND am.AirlineId = c.AirlineId AND NOT c.is_baseline)
                        OR (am.kind = 'pooled' AND c.is_baseline)
    LEFT JOIN models pm ON pm.kind = 'probability' AND pm.AirlineId = CASE WHEN c.is_baseline
        THEN (SELECT id FROM carrier_codes WHERE Reporting_Airline = 'AS') ELSE c.AirlineId END
  )
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY PredictedDelayAmount, AirlineId)::INTEGER AS rank
  FROM scored
),
-- Elastic-net fits by coordinate descent on standardised moments (alpha 0.8).
-- Three families: the training rows, the same rows under the supplied ids, and
-- the training rows before 2016, which are fitted with several penalties.
penalties(family, penalty) AS (
  VALUES ('training', 0.3::DOUBLE), ('supplied', 0.3), ('before 2016', 0.01), ('before 2016', 0.1),
    ('before 2016', 0.3), ('before 2016', 1.0)
),
samples AS (
  SELECT family, kind, CASE WHEN kind <> 'pooled' THEN AirlineId END AS g, FlightDate::DOUBLE AS x1,
    AirlineId::DOUBLE AS x2, OriginId::DOUBLE AS x3, DestId::DOUBLE AS x4,
    CASE kind WHEN 'pooled' THEN NonAirlineDelay::DOUBLE WHEN 'amount' THEN AirlineDelay::DOUBLE
      WHEN 'probability' THEN isDelayed ELSE Cancelled::DOUBLE END AS y
  FROM (
    SELECT 'training' AS family, FlightDate, AirlineId, OriginId, DestId, AirlineDelay, NonAirlineDelay, isDelayed, Cancelled
    FROM kept WHERE FlightDate < 1483254000
    UNION ALL
    SELECT 'supplied', FlightDate, AirlineId, OriginId, DestId, AirlineDelay, NonAirlineDelay, isDelayed, NULL
    FROM supplied_kept WHERE FlightDate < 1483254000
    UNION ALL
    SELECT 'before 2016', FlightDate, AirlineId, OriginId, DestId, AirlineDelay, NonAirlineDelay, isDelayed, NULL
    FROM kept WHERE FlightDate < 1451631600
  ) CROSS JOIN (VALUES ('pooled'), ('amount'), ('probability'), ('cancellation')) AS kinds(kind)
  WHERE kind <> 'cancellation' OR (Cancelled IS NOT NULL AND NOT isnan(Cancelled))
),
fit_stats AS (
  SELECT family, kind, g, count(*) AS n, avg(x1) AS m1, CASE WHEN min(x1) = max(x1) THEN 0.0 ELSE var_pop(x1) END AS v1, CASE WHEN min(x1) = max(x1) THEN min(x1) ELSE avg(x1) END AS mm1, covar_pop(x1, y) AS cy1, avg(x2) AS m2, CASE WHEN min(x2) = max(x2) THEN 0.0 ELSE var_pop(x2) END AS v2, CASE WHEN min(x2) = max(x2) THEN min(x2) ELSE avg(x2) END AS mm2, covar_pop(x2, y) AS cy2, avg(x3) AS m3, CASE WHEN min(x3) = max(x3) THEN 0.0 ELSE var_pop(x3) END AS v3, CASE WHEN min(x3) = max(x3) THEN min(x3) ELSE avg(x3) END AS mm3, covar_pop(x3, y) AS cy3, avg(x4) AS m4, CASE WHEN min(x4) = max(x4) THEN 0.0 ELSE var_pop(x4) END AS v4, CASE WHEN min(x4) = max(x4) THEN min(x4) ELSE avg(x4) END AS mm4, covar_pop(x4, y) AS cy4, covar_pop(x1, x2) AS c12, covar_pop(x1, x3) AS c13, covar_pop(x1, x4) AS c14, covar_pop(x2, x3) AS c23, covar_pop(x2, x4) AS c24, covar_pop(x3, x4) AS c34, avg(y) AS my, CASE WHEN min(y) = max(y) THEN 0.0 ELSE var_pop(y) END AS vy
  FROM samples GROUP BY family, kind, g
),
fit_norm AS (
  SELECT family, penalty, kind, g, n, my, sqrt(vy) AS sy, mm1, mm2, mm3, mm4,
    sqrt(v1) AS s1, sqrt(v2) AS s2, sqrt(v3) AS s3, sqrt(v4) AS s4,
    CASE WHEN v1 > 0 AND vy > 0 THEN cy1 / (sqrt(v1) * sqrt(vy)) ELSE 0.0 END AS r1, CASE WHEN v2 > 0 AND vy > 0 THEN cy2 / (sqrt(v2) * sqrt(vy)) ELSE 0.0 END AS r2, CASE WHEN v3 > 0 AND vy > 0 THEN cy3 / (sqrt(v3) * sqrt(vy)) ELSE 0.0 END AS r3, CASE WHEN v4 > 0 AND vy > 0 THEN cy4 / (sqrt(v4) * sqrt(vy)) ELSE 0.0 END AS r4,
    CASE WHEN v1 > 0 AND v2 > 0 THEN c12 / (sqrt(v1) * sqrt(v2)) ELSE 0.0 END AS r12, CASE WHEN v1 > 0 AND v3 > 0 THEN c13 / (sqrt(v1) * sqrt(v3)) ELSE 0.0 END AS r13, CASE WHEN v1 > 0 AND v4 > 0 THEN c14 / (sqrt(v1) * sqrt(v4)) ELSE 0.0 END AS r14, CASE WHEN v2 > 0 AND v3 > 0 THEN c23 / (sqrt(v2) * sqrt(v3)) ELSE 0.0 END AS r23, CASE WHEN v2 > 0 AND v4 > 0 THEN c24 / (sqrt(v2) * sqrt(v4)) ELSE 0.0 END AS r24, CASE WHEN v3 > 0 AND v4 > 0 THEN c34 / (sqrt(v3) * sqrt(v4)) ELSE 0.0 END AS r34,
    CASE WHEN vy > 0 THEN penalty * 0.8 / sqrt(vy) END AS l1,
    CASE WHEN vy > 0 THEN penalty * 0.2 / sqrt(vy) END AS l2
  FROM fit_stats JOIN penalties USING (family)
),
fit_steps AS (
  SELECT family, penalty, kind, g, 0 AS step, 0.0::DOUBLE AS v1, 0.0::DOUBLE AS v2, 0.0::DOUBLE AS v3, 0.0::DOUBLE AS v4 FROM fit_norm
  UNION ALL
  SELECT c.family, c.penalty, c.kind, c.g, c.step + 1,
    CASE WHEN c.step % 4 = 0 THEN (CASE WHEN s1 = 0 OR sy = 0 THEN 0.0 ELSE sign((r1 - (r12 * c.v2 + r13 * c.v3 + r14 * c.v4))) * greatest(abs((r1 - (r12 * c.v2 + r13 * c.v3 + r14 * c.v4))) - l1, 0.0) / (1.0 + l2) END) ELSE c.v1 END AS v1,
    CASE WHEN c.step % 4 = 1 THEN (CASE WHEN s2 = 0 OR sy = 0 THEN 0.0 ELSE sign((r2 - (r12 * c.v1 + r23 * c.v3 + r24 * c.v4))) * greatest(abs((r2 - (r12 * c.v1 + r23 * c.v3 + r24 * c.v4))) - l1, 0.0) / (1.0 + l2) END) ELSE c.v2 END AS v2,
    CASE WHEN c.step % 4 = 2 THEN (CASE WHEN s3 = 0 OR sy = 0 THEN 0.0 ELSE sign((r3 - (r13 * c.v1 + r23 * c.v2 + r34 * c.v4))) * greatest(abs((r3 - (r13 * c.v1 + r23 * c.v2 + r34 * c.v4))) - l1, 0.0) / (1.0 + l2) END) ELSE c.v3 END AS v3,
    CASE WHEN c.step % 4 = 3 THEN (CASE WHEN s4 = 0 OR sy = 0 THEN 0.0 ELSE sign((r4 - (r14 * c.v1 + r24 * c.v2 + r34 * c.v3))) * greatest(abs((r4 - (r14 * c.v1 + r24 * c.v2 + r34 * c.v3))) - l1, 0.0) / (1.0 + l2) END) ELSE c.v4 END AS v4
  FROM fit_steps c JOIN fit_norm f ON c.family = f.family AND c.penalty = f.penalty AND c.kind = f.kind AND c.g IS NOT DISTINCT FROM f.g
  WHERE c.step < 8000
),
all_fits AS (
  SELECT f.family, f.penalty, f.kind, f.g AS AirlineId, f.n,
    f.my - ((CASE WHEN f.s1 > 0 THEN c.v1 * f.sy / f.s1 ELSE 0.0 END) * f.mm1 + (CASE WHEN f.s2 > 0 THEN c.v2 * f.sy / f.s2 ELSE 0.0 END) * f.mm2 + (CASE WHEN f.s3 > 0 THEN c.v3 * f.sy / f.s3 ELSE 0.0 END) * f.mm3 + (CASE WHEN f.s4 > 0 THEN c.v4 * f.sy / f.s4 ELSE 0.0 END) * f.mm4) AS intercept,
    [(CASE WHEN f.s1 > 0 THEN c.v1 * f.sy / f.s1 ELSE 0.0 END) + 0.0, (CASE WHEN f.s2 > 0 THEN c.v2 * f.sy / f.s2 ELSE 0.0 END) + 0.0, (CASE WHEN f.s3 > 0 THEN c.v3 * f.sy / f.s3 ELSE 0.0 END) + 0.0, (CASE WHEN f.s4 > 0 THEN c.v4 * f.sy / f.s4 ELSE 0.0 END) + 0.0] AS coefficients,
    [f.mm1, f.mm2, f.mm3, f.mm4] AS feature_means
  FROM fit_norm f JOIN fit_steps c ON c.family = f.family AND c.penalty = f.penalty AND c.kind = f.kind AND c.g IS NOT DISTINCT FROM f.g AND c.step = 8000
),
fitted AS (SELECT * FROM all_fits WHERE family = 'training'),
retrained AS (SELECT * FROM all_fits WHERE family = 'supplied'),
-- The latest delivery of every flight, with its planned times in minutes since 1970-01-01.
latest_flights AS (
  SELECT DISTINCT f.* FROM flight_records f
  JOIN (
    SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest, CRSDepTime, max(source_file) AS latest
    FROM flight_records GROUP BY ALL
  ) l ON f.FlightDate IS NOT DISTINCT FROM l.FlightDate AND f.Reporting_Airline IS NOT DISTINCT FROM l.Reporting_Airline
    AND f.Flight_Number_Reporting_Airline IS NOT DISTINCT FROM l.Flight_Number_Reporting_Airline
    AND f.Origin IS NOT DISTINCT FROM l.Origin AND f.Dest IS NOT DISTINCT FROM l.Dest
    AND f.CRSDepTime IS NOT DISTINCT FROM l.CRSDepTime AND f.source_file = l.latest
),
legs AS (
  SELECT f.* EXCLUDE (FlightDate), t.FlightDate, depart,
    epoch(t.FlightDate::TIMESTAMP)::BIGINT // 60 + depart AS leaves,
    CASE WHEN isfinite(try_cast(f.ArrDelay AS DOUBLE)) THEN try_cast(f.ArrDelay AS DOUBLE) ELSE 0 END AS arrival_delay,
    CASE WHEN isfinite(try_cast(f.DepDelay AS DOUBLE)) THEN try_cast(f.DepDelay AS DOUBLE) ELSE 0 END AS departure_delay,
    CASE WHEN try_cast(f.ArrDelayMinutes AS DOUBLE) > 0 AND NOT isnan(try_cast(f.ArrDelayMinutes AS DOUBLE)) THEN try_cast(f.ArrDelayMinutes AS DOUBLE) ELSE 0 END AS late_arrival,
    CASE WHEN try_cast(f.LateAircraftDelay AS DOUBLE) > 0 AND NOT isnan(try_cast(f.LateAircraftDelay AS DOUBLE)) THEN try_cast(f.LateAircraftDelay AS DOUBLE) ELSE 0 END AS late,
    coalesce(try_cast(f.Cancelled AS DOUBLE) = 1, false) AS is_cancelled,
    coalesce(try_cast(f.Cancelled AS DOUBLE) = 1, false) OR coalesce(try_cast(f.Diverted AS DOUBLE) = 1, false) AS failed
  FROM latest_flights f
  JOIN (SELECT DISTINCT FlightDate_text, FlightDate FROM typed_flights) t ON f.FlightDate = t.FlightDate_text,
    LATERAL (SELECT left(f.CRSDepTime, 2)::BIGINT * 60 + right(f.CRSDepTime, 2)::BIGINT AS depart)
  WHERE t.FlightDate IS NOT NULL AND depart IS NOT NULL
),
flown_legs AS (
  SELECT * FROM legs WHERE Reporting_Airline IS NOT NULL AND Tail_Number IS NOT NULL AND NOT is_cancelled
),
timed_legs AS (
  SELECT l.*, leaves - depart + arrive + CASE WHEN arrive < depart THEN 1440 ELSE 0 END AS due
  FROM legs l, LATERAL (SELECT left(l.CRSArrTime, 2)::BIGINT * 60 + right(l.CRSArrTime, 2)::BIGINT AS arrive)
  WHERE arrive IS NOT NULL
)
