"""Declarative definitions of the two trip datasets.

Every job is driven by a :class:`Dataset`, so adding a service only requires a new definition.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tripmart.functions.conversions import FLOAT, TEXT, TIMESTAMP, INTEGER
from tripmart.schemas import Columns

# These two columns identify a delivery: the source file in which a raw row arrived.
DELIVERY_COLUMNS = ("source_month", "ingest_date")
# The pickup and drop-off location of a raw trip, and their surrogate keys in a fact table.
ROUTE_COLUMNS = ("pulocationid", "dolocationid")
ROUTE_KEYS = ("pick_up_location_key", "drop_off_location_key")


@dataclass(frozen=True)
class Lookup:
    """A dimension role that maps the raw ``column`` to the surrogate key column ``key``.

    An unmatched trip is dropped if the lookup is ``required``, and gets a null key otherwise.
    """

    name: str
    dimension: str
    column: str
    key: str
    required: bool = True

    @property
    def matches(self) -> str:
        """The name of the audit column that counts a trip's matching dimension rows."""
        return f"{self.name}_matches"


@dataclass(frozen=True, eq=False)
class Dataset:
    """The definition of a service's raw files, fact table and warehouse table.

    The fields from ``pickup_time`` onward map shared concepts to the service's own columns. The
    monetary columns in ``payments`` sum to the total paid by the rider, which is null if the first
    of them is null. The remaining monetary columns are listed in ``other_amounts``.
    """

    name: str
    raw_columns: Columns
    lookups: tuple[Lookup, ...]
    fact_columns: Columns
    table_columns: Columns
    fact_files: int | None
    pickup_time: str
    dropoff_time: str
    miles: str
    fare: str
    tip: str
    payments: tuple[str, ...]
    other_amounts: tuple[str, ...]

    def __repr__(self) -> str:
        return f"Dataset({self.name!r})"

    @property
    def raw_table(self) -> str:
        """The name of the input table with the raw trips."""
        return f"{self.name}_trips"

    @property
    def output_folder(self) -> str:
        """The name of the fact table's output folder."""
        return f"{self.name}_trip"

    @property
    def stage_name(self) -> str:
        """The name of the staging view over the output folder."""
        return f"{self.name}_stage"

    @property
    def table_name(self) -> str:
        """The name of the typed warehouse table."""
        return f"FACT_{self.name.upper()}_TRIP"

    @property
    def trip_columns(self) -> tuple[str, ...]:
        """The raw columns, excluding delivery metadata."""
        return tuple(name for name in self.raw_columns if name not in DELIVERY_COLUMNS)

    @property
    def amounts(self) -> tuple[str, ...]:
        """All raw monetary columns."""
        return (*self.payments, *self.other_amounts)

    @property
    def provider(self) -> Lookup:
        """The lookup for the company that reported the trip; must be first in ``lookups``."""
        return self.lookups[0]

    @property
    def identity(self) -> tuple[str, ...]:
        """The raw columns used as a composite natural key, since trips have no ID."""
        return (
            self.provider.column,
            self.pickup_time,
            self.dropoff_time,
            *ROUTE_COLUMNS,
        )

    @property
    def required_lookups(self) -> tuple[Lookup, ...]:
        """The lookups that drop unmatched trips, in order of precedence as rejection reasons."""
        return tuple(lookup for lookup in self.lookups if lookup.required)

    def requiring(self, name: str) -> "Dataset":
        """Return a copy with the named lookup required, for reports that need its key."""
        lookups = (
            replace(x, required=True) if x.name == name else x for x in self.lookups
        )
        return replace(self, lookups=tuple(lookups))

    def lookup(self, name: str) -> Lookup:
        """Return the lookup with the given name."""
        return {lookup.name: lookup for lookup in self.lookups}[name]

    def roles_of(self, dimension: str) -> tuple[Lookup, ...]:
        """Return the lookups that reference ``dimension``."""
        return tuple(lookup for lookup in self.lookups if lookup.dimension == dimension)


# Raw trip or fact DataFrames, keyed by dataset.
FramesByDataset = Mapping[Dataset, DataFrame]

# Street-hail taxis. The column lists follow the published file and table schemas.
GREEN = Dataset(
    name="green",
    raw_columns={
        "vendorid": "bigint",
        "lpep_pickup_datetime": "timestamp_ntz",
        "lpep_dropoff_datetime": "timestamp_ntz",
        "store_and_fwd_flag": "string",
        "ratecodeid": "double",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "passenger_count": "double",
        "trip_distance": "double",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "ehail_fee": "int",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "payment_type": "double",
        "trip_type": "double",
        "congestion_surcharge": "double",
        "source_month": "date",
        "ingest_date": "date",
    },
    lookups=(
        Lookup("vendor", "vendor", "vendorid", "VENDOR_KEY"),
        Lookup("trip_type", "trip_type", "trip_type", "TRIP_TYPE_KEY"),
        Lookup("rate_code", "rate_code", "ratecodeid", "RATE_CODE_KEY"),
        Lookup("payment_type", "payment_type", "payment_type", "PAYMENT_TYPE_KEY"),
        Lookup("pickup_zone", "zone", "pulocationid", "PICK_UP_LOCATION_KEY"),
        Lookup("dropoff_zone", "zone", "dolocationid", "DROP_OFF_LOCATION_KEY"),
        Lookup("pickup_date", "date", "lpep_pickup_datetime", "LPEP_PICKUP_DATE_KEY"),
        Lookup(
            "dropoff_date", "date", "lpep_dropoff_datetime", "LPEP_DROPOFF_DATE_KEY"
        ),
    ),
    fact_columns={
        "VENDOR_KEY": "int",
        "LPEP_PICKUP_DATE_KEY": "bigint",
        "LPEP_DROPOFF_DATE_KEY": "bigint",
        "PICK_UP_LOCATION_KEY": "bigint",
        "DROP_OFF_LOCATION_KEY": "bigint",
        "RATE_CODE_KEY": "int",
        "TRIP_TYPE_KEY": "int",
        "PAYMENT_TYPE_KEY": "int",
        "LPEP_PICKUP_DATETIME": "timestamp_ntz",
        "LPEP_DROPOFF_DATETIME": "timestamp_ntz",
        "STORE_AND_FWD_FLAG": "string",
        "PASSENGER_COUNT": "double",
        "TRIP_DISTANCE": "double",
        "FARE_AMOUNT": "double",
        "EXTRA": "double",
        "MTA_TAX": "double",
        "EHAIL_FEE": "int",
        "IMPROVEMENT_SURCHARGE": "double",
        "TIP_AMOUNT": "double",
        "TOLLS_AMOUNT": "double",
        "TOTAL_AMOUNT": "double",
    },
    table_columns={
        "VENDOR_KEY": INTEGER,
        "LPEP_PICKUP_DATE_KEY": INTEGER,
        "LPEP_DROPOFF_DATE_KEY": INTEGER,
        "LPEP_PICKUP_DATETIME": TIMESTAMP,
        "LPEP_DROPOFF_DATETIME": TIMESTAMP,
        "RATE_CODE_KEY": INTEGER,
        "PICK_UP_LOCATION_KEY": INTEGER,
        "DROP_OFF_LOCATION_KEY": INTEGER,
        "PAYMENT_TYPE_KEY": INTEGER,
        "TRIP_TYPE_KEY": INTEGER,
        "PASSENGER_COUNT": INTEGER,
        "TRIP_DISTANCE": FLOAT,
        "STORE_AND_FWD_FLAG": TEXT,
        "FARE_AMOUNT": FLOAT,
        "EXTRA": FLOAT,
        "EHAIL_FEE": INTEGER,
        "MTA_TAX": FLOAT,
        "TIP_AMOUNT": FLOAT,
        "TOLLS_AMOUNT": FLOAT,
        "IMPROVEMENT_SURCHARGE": FLOAT,
        "TOTAL_AMOUNT": FLOAT,
    },
    fact_files=None,
    pickup_time="lpep_pickup_datetime",
    dropoff_time="lpep_dropoff_datetime",
    miles="trip_distance",
    fare="fare_amount",
    tip="tip_amount",
    payments=("total_amount",),
    other_amounts=(
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "ehail_fee",
        "improvement_surcharge",
        "congestion_surcharge",
    ),
)

# High-volume for-hire vehicles. Trips are kept even if their dates are not in the date dimension.
FHVHV = Dataset(
    name="fhvhv",
    raw_columns={
        "hvfhs_license_num": "string",
        "dispatching_base_num": "string",
        "originating_base_num": "string",
        "request_datetime": "timestamp_ntz",
        "on_scene_datetime": "timestamp_ntz",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "trip_miles": "double",
        "trip_time": "bigint",
        "base_passenger_fare": "double",
        "tolls": "double",
        "bcf": "double",
        "sales_tax": "double",
        "congestion_surcharge": "double",
        "airport_fee": "double",
        "tips": "double",
        "driver_pay": "double",
        "shared_request_flag": "string",
        "shared_match_flag": "string",
        "access_a_ride_flag": "string",
        "wav_request_flag": "string",
        "wav_match_flag": "string",
        "source_month": "date",
        "ingest_date": "date",
    },
    lookups=(
        Lookup("license", "license", "hvfhs_license_num", "HVFHS_LICENSE_KEY"),
        Lookup("pickup_zone", "zone", "pulocationid", "PICK_UP_LOCATION_KEY"),
        Lookup("dropoff_zone", "zone", "dolocationid", "DROP_OFF_LOCATION_KEY"),
        Lookup(
            "request_date",
            "date",
            "request_datetime",
            "REQUEST_DATE_KEY",
            required=False,
        ),
        Lookup(
            "on_scene_date",
            "date",
            "on_scene_datetime",
            "ON_SCENE_DATE_KEY",
            required=False,
        ),
        Lookup(
            "pickup_date", "date", "pickup_datetime", "PICKUP_DATE_KEY", required=False
        ),
        Lookup(
            "dropoff_date",
            "date",
            "dropoff_datetime",
            "DROPOFF_DATE_KEY",
            required=False,
        ),
    ),
    fact_columns={
        "HVFHS_LICENSE_KEY": "int",
        "PICK_UP_LOCATION_KEY": "bigint",
        "DROP_OFF_LOCATION_KEY": "bigint",
        "REQUEST_DATE_KEY": "bigint",
        "ON_SCENE_DATE_KEY": "bigint",
        "PICKUP_DATE_KEY": "bigint",
        "DROPOFF_DATE_KEY": "bigint",
        "PICKUP_DATETIME": "timestamp_ntz",
        "DROPOFF_DATETIME": "timestamp_ntz",
        "REQUEST_DATETIME": "timestamp_ntz",
        "ON_SCENE_DATETIME": "timestamp_ntz",
        "DISPATCHING_BASE_NUM": "string",
        "ORIGINATING_BASE_NUM": "string",
        "TRIP_MILES": "double",
        "TRIP_TIME": "bigint",
        "BASE_PASSENGER_FARE": "double",
        "TOLLS": "double",
        "BCF": "double",
        "SALES_TAX": "double",
        "CONGESTION_SURCHARGE": "double",
        "AIRPORT_FEE": "double",
        "TIPS": "double",
        "DRIVER_PAY": "double",
        "SHARED_REQUEST_FLAG": "string",
        "SHARED_MATCH_FLAG": "string",
        "ACCESS_A_RIDE_FLAG": "string",
        "WAV_REQUEST_FLAG": "string",
        "WAV_MATCH_FLAG": "string",
    },
    table_columns={
        "HVFHS_LICENSE_KEY": TEXT,
        "DISPATCHING_BASE_NUM": TEXT,
        "ORIGINATING_BASE_NUM": TEXT,
        "REQUEST_DATETIME": TIMESTAMP,
        "ON_SCENE_DATETIME": TIMESTAMP,
        "PICKUP_DATETIME": TIMESTAMP,
        "DROPOFF_DATETIME": TIMESTAMP,
        "PICKUP_DATE_KEY": INTEGER,
        "DROPOFF_DATE_KEY": INTEGER,
        "REQUEST_DATE_KEY": INTEGER,
        "ON_SCENE_DATE_KEY": INTEGER,
        "PICK_UP_LOCATION_KEY": INTEGER,
        "DROP_OFF_LOCATION_KEY": INTEGER,
        "TRIP_MILES": FLOAT,
        "TRIP_TIME": INTEGER,
        "BASE_PASSENGER_FARE": FLOAT,
        "TOLLS": FLOAT,
        "BCF": FLOAT,
        "SALES_TAX": FLOAT,
        "CONGESTION_SURCHARGE": FLOAT,
        "AIRPORT_FEE": FLOAT,
        "TIPS": FLOAT,
        "DRIVER_PAY": FLOAT,
        "SHARED_REQUEST_FLAG": TEXT,
        "SHARED_MATCH_FLAG": TEXT,
        "ACCESS_A_RIDE_FLAG": TEXT,
        "WAV_REQUEST_FLAG": TEXT,
        "WAV_MATCH_FLAG": TEXT,
    },
    fact_files=10,
    pickup_time="pickup_datetime",
    dropoff_time="dropoff_datetime",
    miles="trip_miles",
    fare="base_passenger_fare",
    tip="tips",
    payments=(
        "base_passenger_fare",
        "tolls",
        "bcf",
        "sales_tax",
        "congestion_surcharge",
        "airport_fee",
        "tips",
    ),
    other_amounts=("driver_pay",),
)

DATASETS = (GREEN, FHVHV)
