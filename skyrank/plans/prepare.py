"""Preparation jobs: raw flight rows to typed rows, dictionaries and features.

Each public function taking ``(spark, folder)`` reads the tables in ``folder``
(``flight_records.parquet`` and, where named, the supplied lookups) and
returns a DataFrame. Jobs that must store their output write to a fresh
folder under the shared checkpoint location and return the rows read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank import schemas
from skyrank.config import DEFAULT_MODEL_SETTINGS, FEATURE_TABLE_COLUMNS, ModelSettings
from skyrank.functions.parsing import local_midnight_epoch, parse_day
from skyrank.operators import dictionary as dictionaries
from skyrank.operators import encode
from skyrank.operators import flights as flight_ops
from skyrank.sources import tables, workspace


def flight_records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "flight_records")


@dataclass(frozen=True)
class PreparedFlights:
    """Locations and read-back tables of one preparation run."""

    root: str
    snapshot: DataFrame
    carriers: DataFrame
    airports: DataFrame
    features: DataFrame
    rejected: DataFrame


def measured_from_typed(typed: DataFrame) -> DataFrame:
    """Typed rows (``FlightDate`` a date) with the delay totals, date as ``flight_day``."""
    return flight_ops.with_delay_totals(typed.withColumnRenamed("FlightDate", "flight_day"))


def features_from_typed(
    typed: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Feature-table rows from typed rows and stored dictionaries (plus ``carry`` columns)."""
    encoded = encode.encode_codes(measured_from_typed(typed), carriers, airports)
    return encode.feature_rows(encoded, settings.time_zone, carry)


def prepare(
    raw: DataFrame, root: str, settings: ModelSettings = DEFAULT_MODEL_SETTINGS, store_rejected: bool = True
) -> PreparedFlights:
    """Run the whole preparation, writing every table under ``root``.

    Writes, each failing if it exists: ``typed_flights`` (the typed snapshot
    of the twelve columns), ``carrier_codes`` and ``airport_codes`` (dense
    dictionaries over all typed rows), ``features`` and ``rejected`` (rows
    whose date cannot be read). Later steps read the written snapshot and
    dictionaries instead of recomputing them from the raw rows. Without
    ``store_rejected``, rejected rows are not written but found when read, which
    spares jobs that do not need them a scan of the raw rows.
    """
    spark = raw.sparkSession
    paths = {name: f"{root}/{name}" for name in ("typed_flights", "carrier_codes", "airport_codes", "features", "rejected")}
    tables.write_new_table(flight_ops.typed_flights(raw), paths["typed_flights"])
    typed = spark.read.parquet(paths["typed_flights"])
    both = workspace.stage(dictionaries.code_dictionaries(typed), "dictionaries")
    new_carriers, new_airports = dictionaries.split_dictionaries(both)
    tables.write_new_table(new_carriers, paths["carrier_codes"])
    tables.write_new_table(new_airports, paths["airport_codes"])
    carriers = spark.read.parquet(paths["carrier_codes"])
    airports = spark.read.parquet(paths["airport_codes"])
    tables.write_new_table(features_from_typed(typed, carriers, airports, settings), paths["features"])
    rejected = flight_ops.reject_bad_flights(raw)
    if store_rejected:
        tables.write_new_table(rejected, paths["rejected"])
        rejected = spark.read.parquet(paths["rejected"])
    return PreparedFlights(
        root=root,
        snapshot=typed,
        carriers=carriers,
        airports=airports,
        features=spark.read.parquet(paths["features"]),
        rejected=rejected,
    )


def staged_dictionaries(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Carrier and airport dictionaries from one scan, written once to scratch and read back."""
    return dictionaries.split_dictionaries(workspace.stage(dictionaries.code_dictionaries(typed), "dictionaries"))


def prepared_features(
    raw: DataFrame, settings: ModelSettings = DEFAULT_MODEL_SETTINGS, carry: tuple[str, ...] = ()
) -> DataFrame:
    """The feature table as a lazy DataFrame, with freshly numbered dictionaries.

    ``carry`` keeps further typed columns (for example ``Cancelled``).
    """
    typed = flight_ops.typed_flights(raw)
    carriers, airports = staged_dictionaries(typed)
    return features_from_typed(typed, carriers, airports, settings, carry)


def coded_flights(
    raw: DataFrame, settings: ModelSettings = DEFAULT_MODEL_SETTINGS, carry: tuple[str, ...] = ()
) -> DataFrame:
    """The flights of the feature table with their codes instead of ids.

    Every code that is not null gets an id, so no dictionary is needed to tell
    which flights are in the table, and the raw rows are read once. ``carry``
    keeps further raw columns.
    """
    rows = measured_from_typed(flight_ops.typed_flights(raw, carry)).dropna(
        subset=["flight_day", "Reporting_Airline", "Origin", "Dest"]
    )
    return rows.withColumn("FlightDate", local_midnight_epoch(F.col("flight_day"), settings.time_zone))


def supplied_features(
    raw: DataFrame, carriers: DataFrame, airports: DataFrame, settings: ModelSettings = DEFAULT_MODEL_SETTINGS
) -> DataFrame:
    """The feature table encoded with supplied dictionaries (unknown codes drop)."""
    return features_from_typed(flight_ops.typed_flights(raw), carriers, airports, settings)


# Jobs over a folder of tables.


def raw_flight_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve used columns of every flight row, as text."""
    return flight_ops.raw_flight_columns(flight_records(spark, folder))


def typed_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve columns typed; unreadable values are null, no row dropped."""
    return flight_ops.typed_flights(flight_records(spark, folder))


def typed_flights_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed snapshot as Parquet (failing if it exists) and read it back."""
    path = workspace.fresh_folder(spark, "typed-flights")
    tables.write_new_table(flight_ops.typed_flights(flight_records(spark, folder)), path)
    return spark.read.schema(schemas.TYPED_FLIGHTS).parquet(path)


def delay_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Filled causes, delay totals and the delayed flag for every flight row."""
    return flight_ops.delay_totals(flight_records(spark, folder))


def flight_epochs(spark: SparkSession, folder: str, settings: ModelSettings = DEFAULT_MODEL_SETTINGS) -> DataFrame:
    """Each distinct date text with its day and local-midnight epoch seconds."""
    texts = flight_records(spark, folder).select("FlightDate").distinct()
    day = parse_day(F.col("FlightDate"))
    return texts.select(
        "FlightDate",
        day.alias("flight_day"),
        local_midnight_epoch(day, settings.time_zone).alias("epoch_seconds"),
    )


def reject_bad_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose flight date cannot be read, written to a quarantine table and read back."""
    path = workspace.fresh_folder(spark, "rejected")
    tables.write_new_table(flight_ops.reject_bad_flights(flight_records(spark, folder)), path)
    return spark.read.parquet(path)


def distinct_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct carrier codes before any exclusion."""
    return dictionaries.distinct_carriers(flight_records(spark, folder))


def airport_code_union(spark: SparkSession, folder: str) -> DataFrame:
    """Every airport code seen as an origin or a destination."""
    return dictionaries.airport_code_union(flight_records(spark, folder))


def carrier_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Dense carrier ids, written (failing if the target exists) and read back."""
    path = workspace.fresh_folder(spark, "carrier-codes")
    tables.write_new_table(dictionaries.carrier_dictionary(flight_records(spark, folder)), path)
    return spark.read.parquet(path)


def airport_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Dense airport ids shared by both roles, written and read back."""
    path = workspace.fresh_folder(spark, "airport-codes")
    tables.write_new_table(dictionaries.airport_dictionary(flight_records(spark, folder)), path)
    return spark.read.parquet(path)


def encode_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows with carrier, origin and destination ids; null codes drop, null dates stay."""
    typed = flight_ops.typed_flights(flight_records(spark, folder))
    carriers, airports = staged_dictionaries(typed)
    encoded = encode.encode_codes(typed, carriers, airports)
    return encoded.select("FlightDate", "Reporting_Airline", "AirlineId", "Origin", "OriginId", "Dest", "DestId")


def prepare_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The full preparation into a fresh folder; returns the stored feature table."""
    root = workspace.fresh_folder(spark, "prepare")
    return prepare(flight_records(spark, folder), root).features


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows as a four-double feature vector next to the labels."""
    return encode.feature_vectors(prepared_features(flight_records(spark, folder)))


def encode_with_supplied_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table built with the supplied ``carrier_codes`` and ``airport_codes``."""
    carriers = tables.read_table(spark, folder, "carrier_codes")
    airports = tables.read_table(spark, folder, "airport_codes")
    return supplied_features(flight_records(spark, folder), carriers, airports).select(*FEATURE_TABLE_COLUMNS)
