"""Upsert for-hire trips by key, applying corrections and deduplicating redelivered rows."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.times import month_of
from tripmart.operators.broadcast import broadcast_if_few_rows
from tripmart.plans.datasets import FHVHV
from tripmart.scratch import create_scratch_folder
from tripmart.session import run_concurrently
from tripmart.sinks.folders import overwrite_partitions
from tripmart.sinks.tables import PartitionedTable
from tripmart.sources.inputs import Inputs

KEY_COLUMNS = FHVHV.identity
AMOUNT_COLUMNS = ("base_passenger_fare", "tips", "driver_pay")
# A month is compacted when it would exceed this many partitions.
MAX_PARTS_PER_MONTH = 16

# Maps partition names to their paths.
PartPaths = Mapping[str, str]
# The row count and checksum for one ingest date.
Checksum = list[int]

_COLUMNS = {
    **{name: FHVHV.raw_columns[name] for name in (*KEY_COLUMNS, *AMOUNT_COLUMNS)},
    "first_ingest_date": "date",
    "last_ingest_date": "date",
    "part": "string",
}
_KEY_NOT_NULL_SQL = " AND ".join(f"{name} IS NOT NULL" for name in KEY_COLUMNS)


def deduplicate_trips(versions: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the most recently ingested version of each trip, breaking ties by highest amounts.

    Using a max aggregate makes merges order-independent and idempotent, and lets partial
    aggregation remove duplicates before the shuffle. The columns in ``extra_keys`` are added to
    the deduplication key.
    """
    # Pickup time goes first because it is the most selective key, which speeds up the sort.
    keys = dict.fromkeys([FHVHV.pickup_time, *KEY_COLUMNS, *extra_keys])
    merged = versions.groupBy(*keys).agg(
        F.min("first_ingest_date").alias("first_ingest_date"),
        F.max(F.struct("last_ingest_date", *AMOUNT_COLUMNS)).alias("winner"),
    )
    return merged.select(*keys, "first_ingest_date", "winner.*")


class CurrentTrips:
    """A table of the latest version of each trip, with a quarantine for rows with null keys.

    Partitions are named ``MONTH_DAY_VERSION`` and hold the trips of one pickup month written by
    the merge of one ingest date. Each day includes a few late-arriving trips for earlier months.
    Most are inserts that only add a small partition; apart from compaction, partitions are
    rewritten only if their trip keys overlap.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = PartitionedTable(
            spark, f"{root}/trips", _COLUMNS, divided_by="part"
        )
        self.quarantine_path = f"{root}/quarantine"

    def read(self) -> DataFrame:
        """Return the current row for each trip."""
        return self.table.read().drop("part")

    @property
    def merged(self) -> dict[str, Checksum]:
        """The checksum of each ingest date already merged into the table."""
        return self.table.notes.get("merged", {})

    def merge(self, trips: DataFrame) -> None:
        """Merge complete ingest dates in order, committing each atomically.

        Dates already merged with the same checksum are skipped. One pass writes the partitions
        for all remaining dates, and a second pass finds overlapping keys.
        """
        pending = {
            day: checksum
            for day, checksum in _compute_checksums(trips).items()
            if self.merged.get(day) != checksum
        }
        if not pending:
            return
        trips = trips.filter(
            F.col("ingest_date").isin([F.lit(day).cast("date") for day in pending])
        )
        null_key_trips = trips.filter(f"NOT ({_KEY_NOT_NULL_SQL})")
        ingest_date_columns = dict.fromkeys(
            ["first_ingest_date", "last_ingest_date"], F.col("ingest_date")
        )
        _, staged_parts = run_concurrently(
            trips.sparkSession,
            lambda: overwrite_partitions(
                null_key_trips, self.quarantine_path, "ingest_date"
            ),
            lambda: self._write_parts(
                trips.filter(_KEY_NOT_NULL_SQL).withColumns(ingest_date_columns)
            ),
        )
        unchanged_parts = self._settled(
            staged_parts, sum(row_count for row_count, _ in pending.values())
        )
        for day in sorted(pending):
            incoming_parts = {
                part: path for part, path in staged_parts.items() if _day(part) == day
            }
            changes = self._merge_day(day, incoming_parts, unchanged_parts)
            self.table.publish(changes, merged={**self.merged, day: pending[day]})

    def _write_parts(self, versions: DataFrame) -> PartPaths:
        """Deduplicate trips within each ``ingest_date`` and write them without publishing."""
        name_fields = (
            month_of(FHVHV.pickup_time),
            "ingest_date",
            F.lit(self.table.version),
        )
        deduplicated = deduplicate_trips(versions, "ingest_date")
        return self.table.write(
            deduplicated.withColumn("part", F.concat_ws("_", *name_fields))
        )

    def _trip_hashes(self, parts: PartPaths) -> DataFrame:
        return self.table.scan(parts.values()).select(
            "part", F.xxhash64(*KEY_COLUMNS).alias("trip")
        )

    def _settled(self, staged_parts: PartPaths, incoming_row_count: int) -> set[str]:
        """Return the partitions that have no overlapping trip keys and need no compaction."""
        # Existing partitions never overlap each other, so only incoming keys need checking. Keys
        # are unique within a partition, so the partition count bounds the window size. A hash
        # collision would only cause an unnecessary rewrite.
        existing_parts = _filter_parts_by_month(staged_parts, self.table.folders)
        parts = {**existing_parts, **staged_parts}
        hashes = self._trip_hashes(staged_parts)
        incoming_hashes = broadcast_if_few_rows(
            hashes.select("trip"), incoming_row_count
        )
        hashes = hashes.unionByName(
            self._trip_hashes(existing_parts).join(incoming_hashes, "trip", "left_semi")
        )
        hash_count = F.count("*").over(Window.partitionBy("trip"))
        duplicates = hashes.withColumn("holders", hash_count).filter("holders > 1")
        overlapping = {
            part for (part,) in duplicates.select("part").distinct().collect()
        }
        parts_per_month = Counter(map(_get_part_month, parts))
        return {
            p
            for p in parts.keys() - overlapping
            if parts_per_month[_get_part_month(p)] <= MAX_PARTS_PER_MONTH
        }

    def _merge_day(
        self, day: str, incoming_parts: PartPaths, unchanged_parts: set[str]
    ) -> dict[str, str | None]:
        """Merge a day's partitions with existing ones as needed; return the changes to publish."""
        new_parts, existing_parts = (
            {part: path for part, path in parts.items() if part not in unchanged_parts}
            for parts in (incoming_parts, self.table.folders)
        )
        parts_to_rewrite = {
            **_filter_parts_by_month(new_parts, existing_parts),
            **_filter_parts_by_month(existing_parts, new_parts),
        }
        merged_parts = {}
        if parts_to_rewrite:
            versions = self.table.scan(parts_to_rewrite.values())
            merged_parts = self._write_parts(
                versions.withColumn("ingest_date", F.lit(day))
            )
        return {**incoming_parts, **dict.fromkeys(parts_to_rewrite), **merged_parts}


def _compute_checksums(trips: DataFrame) -> dict[str, Checksum]:
    """Compute each ingest date's row count and checksum in one scan, without shuffling trips."""
    row_hash = F.xxhash64(*KEY_COLUMNS, *AMOUNT_COLUMNS, *map(F.isnull, AMOUNT_COLUMNS))
    # Sum only 24 bits of each hash, allowing half a trillion rows per day without overflow.
    checksums = trips.groupBy("ingest_date").agg(
        F.array(F.count("*"), F.sum(F.shiftrightunsigned(row_hash, 40))).alias("seal")
    )
    return dict(checksums.selectExpr("string(ingest_date)", "seal").collect())


def _get_part_month(part: str) -> str:
    return part.split("_")[0]


def _day(part: str) -> str:
    return part.split("_")[1]


def _filter_parts_by_month(reference_parts: PartPaths, parts: PartPaths) -> PartPaths:
    months = set(map(_get_part_month, reference_parts))
    return {
        part: path for part, path in parts.items() if _get_part_month(part) in months
    }


def trip_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the for-hire deliveries into a table with one current row per trip."""
    current_trips = CurrentTrips(
        spark, f"{out_dir or create_scratch_folder(spark)}/current_trips"
    )
    current_trips.merge(Inputs(spark, data_dir).trips(FHVHV))
    return current_trips.read()
