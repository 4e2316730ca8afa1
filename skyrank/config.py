"""Defaults shared by the jobs. Every job takes these as parameters."""

from __future__ import annotations

from dataclasses import dataclass

# The twelve raw columns the delay jobs use, in source order.
RAW_COLUMNS = (
    "FlightDate",
    "Reporting_Airline",
    "Origin",
    "Dest",
    "ArrDelayMinutes",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
    "Cancelled",
    "CancellationCode",
)

# Text columns kept as they are; all other typed columns are 32-bit floats.
TEXT_COLUMNS = ("Reporting_Airline", "Origin", "Dest", "CancellationCode")
MEASURE_COLUMNS = (
    "ArrDelayMinutes",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
    "Cancelled",
)

# Delay causes in report order, with the short names used in cause reports.
CAUSE_COLUMNS = ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay")
CAUSE_NAMES = ("carrier", "weather", "nas", "security", "late_aircraft")

# Model inputs, in the order of every coefficient and mean array.
FEATURE_NAMES = ("FlightDate", "AirlineId", "OriginId", "DestId")

# Feature table columns, in order.
FEATURE_TABLE_COLUMNS = (
    "FlightDate",
    "Reporting_Airline",
    "AirlineId",
    "Origin",
    "OriginId",
    "Dest",
    "DestId",
    "AirlineDelay",
    "NonAirlineDelay",
    "isDelayed",
)

# Model kinds and the label each one predicts.
KIND_LABELS = {
    "amount": "AirlineDelay",
    "probability": "isDelayed",
    "pooled": "NonAirlineDelay",
}

# Id given to the baseline candidate (pooled delay, no specific carrier).
BASELINE_AIRLINE_ID = 9999999999999

# Request outcomes.
STATUS_OK = "ok"
STATUS_BAD_REQUEST = "bad_request"
STATUS_UNKNOWN_AIRPORT = "unknown_airport"
STATUS_NO_MODEL = "no_model"


@dataclass(frozen=True)
class ModelSettings:
    """What to train on and how hard to regularise.

    ``cutoff_date`` is taken at local midnight in ``time_zone``; flights before
    it train, flights on or after it are held out.
    """

    excluded_carriers: tuple[str, ...] = ("US", "FL", "YX", "OH", "G4")
    cutoff_date: str = "2017-01-01"
    time_zone: str = "America/Denver"
    reg_param: float = 0.3
    elastic_net_param: float = 0.8


@dataclass(frozen=True)
class RankSettings:
    """How requests are answered.

    ``baseline_feature_value`` is the carrier id that the pooled model is given
    for the baseline row; by default it is the mean id of its training rows.
    """

    probability_from: str = "AS"
    fallback_score: float = 100.0
    top_k: int = 20
    time_zone: str = "America/Denver"
    baseline_id: int = BASELINE_AIRLINE_ID
    baseline_feature_value: float | None = None


@dataclass(frozen=True)
class Limits:
    """Size bounds that gate broadcasting or collecting a small table."""

    broadcast_rows: int = 1_000_000
    model_rows: int = 100_000
    repeated_flights: int = 4_000_000


DEFAULT_MODEL_SETTINGS = ModelSettings()
DEFAULT_RANK_SETTINGS = RankSettings()
DEFAULT_LIMITS = Limits()
