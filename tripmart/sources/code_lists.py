"""The five static dimensions defined by the trip files' data dictionary."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import Columns, create_literal_df


@dataclass(frozen=True)
class CodeList:
    """A lookup of business codes and labels. Surrogate keys are assigned in order, starting at 1.

    ``columns`` is the output schema: the key, code and label columns.
    """

    columns: Columns
    labels: Mapping[int | str, str]

    def table(self, spark: SparkSession) -> DataFrame:
        """Build the dimension table for this code list."""
        members = [
            (key, *member) for key, member in enumerate(self.labels.items(), start=1)
        ]
        return create_literal_df(spark, members, self.columns)

    def lists(self, column: str) -> str:
        """Return a SQL predicate matching known codes in ``column``. Supports Parquet pushdown."""
        return f"{column} IN ({', '.join(map(repr, self.labels))})"

    def key_of(self, column: str) -> str:
        """Return SQL that maps the code in ``column`` to its surrogate key, or null if unknown."""
        cases = (
            f"WHEN {code!r} THEN {key}" for key, code in enumerate(self.labels, start=1)
        )
        return f"CASE {column} {' '.join(cases)} END"


# Codes and labels from the data dictionary.
CODE_LISTS = {
    "vendor": CodeList(
        {"VENDOR_KEY": "int", "VENDOR_ID": "int", "VENDOR_NAME": "string"},
        {1: "Creative Mobile Technologies, LLC", 2: "VeriFone Inc."},
    ),
    "trip_type": CodeList(
        {"TRIP_TYPE_KEY": "int", "TRIP_TYPE_ID": "int", "TRIP_TYPE_NAME": "string"},
        {1: "Street-hail", 2: "Dispatch"},
    ),
    "rate_code": CodeList(
        {"RATE_CODE_KEY": "int", "RATE_CODE_ID": "int", "RATE_CODE_EFFECT": "string"},
        {
            1: "Standard rate",
            2: "JFK",
            3: "Newark",
            4: "Nassau or Westchester",
            5: "Negotiated fare",
            6: "Group ride",
        },
    ),
    "payment_type": CodeList(
        {
            "PAYMENT_TYPE_KEY": "int",
            "PAYMENT_TYPE_ID": "int",
            "PAYMENT_TYPE_NAME": "string",
        },
        {
            1: "Credit card",
            2: "Cash",
            3: "No charge",
            4: "Dispute",
            5: "Unknown",
            6: "Voided trip",
        },
    ),
    "license": CodeList(
        {
            "HVFHS_LICENSE_KEY": "int",
            "HVFHS_LICENSE_ID": "string",
            "HVFHS_LICENSE_NAME": "string",
        },
        {"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"},
    ),
}

HAS_KNOWN_LICENSE = CODE_LISTS["license"].lists("hvfhs_license_num")
