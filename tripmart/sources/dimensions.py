"""The seven dimensions of the star schema, with CSV storage for the zone and date dimensions."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.broadcast import broadcast_if_small
from tripmart.schemas import Columns, conform_to_schema
from tripmart.session import map_concurrently
from tripmart.sources.code_lists import CODE_LISTS
from tripmart.sources.csv_files import ISO_DATE, read_csv, read_csv_text, write_csv
from tripmart.sources.csv_types import infer_spark_types

# Both schemas start with the surrogate key and the business key. The other columns are optional.
ZONE_COLUMNS = {
    "taxi_zone_key": "bigint",
    "locationid": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}
CALENDAR_COLUMNS = {
    "date_key": "bigint",
    "full_date": "date",
    "day_name": "string",
    "is_holiday": "boolean",
}
_HEADER_ALIASES = {"date": "full_date"}

# The surrogate key, business key and label columns of each dimension.
_MEMBER_COLUMNS = {
    "zone": ("taxi_zone_key", "locationid", "zone_name"),
    "date": ("date_key", "full_date", "day_name"),
    **{name: tuple(code_list.columns) for name, code_list in CODE_LISTS.items()},
}
DIMENSION_NAMES = tuple(_MEMBER_COLUMNS)


@dataclass(frozen=True)
class Dimensions:
    """The zone and date dimensions, together with the built-in code lists.

    Both are maintained manually, so a location or date may be missing, null or duplicated.
    """

    zones: DataFrame
    calendar: DataFrame

    def table(self, name: str) -> DataFrame:
        """Return the named dimension with its original column names."""
        if name in CODE_LISTS:
            return CODE_LISTS[name].table(self.zones.sparkSession)
        return {"zone": self.zones, "date": self.calendar}[name]

    @cached_property
    def keys_by_code(self) -> dict[str, DataFrame]:
        """Lookup tables from ``code`` to surrogate ``key`` for the zone and date dimensions.

        Dates are encoded as epoch days, because hash joins are much faster on integer keys.
        """
        zones_df = self.zones.selectExpr("locationid AS code", "taxi_zone_key AS key")
        dates_df = self.calendar.selectExpr(
            "unix_date(full_date) AS code", "date_key AS key"
        )
        return {
            "zone": broadcast_if_small(zones_df),
            "date": broadcast_if_small(dates_df),
        }

    @cached_property
    def listings_by_code(self) -> dict[str, DataFrame]:
        """Like :attr:`keys_by_code`, but grouped by ``code``, with the row count in ``listings``."""
        zones_df = self.zones.selectExpr("locationid AS code")
        dates_df = self.calendar.selectExpr("unix_date(full_date) AS code")
        return {
            name: broadcast_if_small(
                codes_df.groupBy("code").count().toDF("code", "listings")
            )
            for name, codes_df in {"zone": zones_df, "date": dates_df}.items()
        }


def to_member_schema(dimension_df: DataFrame, name: str) -> DataFrame:
    """Project the dimension ``name`` onto the member schema shared by all dimensions."""
    key_col, code_col, label_col = _MEMBER_COLUMNS[name]
    return dimension_df.selectExpr(
        f"'{name}' AS dimension",
        f"CAST({key_col} AS bigint) AS member_key",
        f"CAST({code_col} AS string) AS member_code",
        f"{label_col} AS member_name",
    )


def get_distinct_locations(zones_df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``locationid`` values of the zone dimension."""
    return zones_df.select("locationid").dropna().distinct()


@dataclass(frozen=True)
class DimensionFiles:
    """Paths to the zone and calendar CSV files. Each path is a file or a folder of files.

    With ``infer_types``, column types are inferred from the data, allowing string keys and
    location IDs such as ``7.0``. Dates are always parsed with ``date_format``.
    """

    zones: str
    calendar: str
    date_format: str = ISO_DATE
    infer_types: bool = False

    @classmethod
    def export(cls, dimensions: Dimensions, folder: str) -> "DimensionFiles":
        """Write both dimensions as CSV under ``folder``."""
        paths = cls(f"{folder}/taxi_zone_dim.csv", f"{folder}/date_dim.csv")
        exports = [
            (dimensions.zones, paths.zones),
            (dimensions.calendar, paths.calendar),
        ]
        map_concurrently(
            dimensions.zones.sparkSession, lambda args: write_csv(*args), exports
        )
        return paths

    def read(self, spark: SparkSession) -> Dimensions:
        """Read both dimensions from CSV.

        Columns are matched by header name, ignoring case and order. ``DATE`` is accepted as an
        alias for ``full_date``, and extra columns are ignored.
        """
        sources = [(self.zones, ZONE_COLUMNS), (self.calendar, CALENDAR_COLUMNS)]
        return Dimensions(
            *map_concurrently(spark, lambda args: self._read(spark, *args), sources)
        )

    def _read(self, spark: SparkSession, path: str, columns: Columns) -> DataFrame:
        raw_df = read_csv_text(spark, path)
        headers = raw_df.columns
        names = [
            _HEADER_ALIASES.get(header.lower(), header.lower()) for header in headers
        ]
        missing_columns = [name for name in list(columns)[:2] if name not in names]
        if missing_columns:
            raise ValueError(
                f"{path} lacks the columns {missing_columns}; it is headed {headers}."
            )
        if self.infer_types:
            inferred_types = dict(zip(names, infer_spark_types(raw_df).values())) | {
                "full_date": "date"
            }
            columns = {
                name: inferred_types.get(name, dtype) for name, dtype in columns.items()
            }
        csv_schema = {
            header: columns.get(name, "string") for header, name in zip(headers, names)
        }
        return conform_to_schema(
            read_csv(spark, path, csv_schema, self.date_format).toDF(*names), columns
        )
