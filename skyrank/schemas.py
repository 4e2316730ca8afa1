"""Declared schemas for every stored or streamed table."""

from __future__ import annotations

from pyspark.sql import types as T

from skyrank.config import MEASURE_COLUMNS, RAW_COLUMNS

# All columns of a delivered on-time flight file, as text, in file order.
FLIGHT_FILE_COLUMNS = (
    "FlightDate",
    "Reporting_Airline",
    "Flight_Number_Reporting_Airline",
    "Tail_Number",
    "Origin",
    "OriginCityName",
    "Dest",
    "DestCityName",
    "CRSDepTime",
    "DepTime",
    "DepDelay",
    "DepDelayMinutes",
    "TaxiOut",
    "TaxiIn",
    "CRSArrTime",
    "ArrTime",
    "ArrDelay",
    "ArrDelayMinutes",
    "Cancelled",
    "CancellationCode",
    "Diverted",
    "CRSElapsedTime",
    "ActualElapsedTime",
    "AirTime",
    "Distance",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
    "source_file",
)

FLIGHT_RECORDS = T.StructType([T.StructField(c, T.StringType()) for c in FLIGHT_FILE_COLUMNS])

RAW_FLIGHTS = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

TYPED_FLIGHTS = T.StructType(
    [
        T.StructField(
            c,
            T.DateType() if c == "FlightDate" else T.FloatType() if c in MEASURE_COLUMNS else T.StringType(),
        )
        for c in RAW_COLUMNS
    ]
)

ROUTE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CARRIER_CODES = T.StructType([T.StructField("Reporting_Airline", T.StringType()), T.StructField("id", T.LongType())])
AIRPORT_CODES = T.StructType([T.StructField("Origin", T.StringType()), T.StructField("id", T.LongType())])
CARRIER_NAMES = T.StructType([T.StructField("AirlineId", T.LongType()), T.StructField("AirlineName", T.StringType())])

FEATURES = T.StructType(
    [
        T.StructField("FlightDate", T.LongType()),
        T.StructField("Reporting_Airline", T.StringType()),
        T.StructField("AirlineId", T.LongType()),
        T.StructField("Origin", T.StringType()),
        T.StructField("OriginId", T.LongType()),
        T.StructField("Dest", T.StringType()),
        T.StructField("DestId", T.LongType()),
        T.StructField("AirlineDelay", T.FloatType()),
        T.StructField("NonAirlineDelay", T.FloatType()),
        T.StructField("isDelayed", T.DoubleType()),
    ]
)

# One fitted model per row.
MODELS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("AirlineId", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("feature_means", T.ArrayType(T.DoubleType())),
    ]
)

FITTED_MODELS = T.StructType([f for f in MODELS.fields if f.name != "feature_names"])

RANKED = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("PredictedDelayAmount", T.DoubleType()),
        T.StructField("AirlineId", T.LongType()),
        T.StructField("AirlineChanceOfDelay", T.DoubleType()),
        T.StructField("Reporting_Airline", T.StringType()),
        T.StructField("AirlineName", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)
