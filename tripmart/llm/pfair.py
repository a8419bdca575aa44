"""Earliest-deadline-first scheduling of integer shares, computed in parallel over spans of slots.

A cohort is a group of ``members`` that each have the same ``share`` of the total. Each member gets
one turn per round. Round ``j`` (zero-based) is released at slot ``floor(j * total / share)`` and
is due before slot ``ceil((j + 1) * total / share)``. Each slot is assigned to the released turn
with the earliest deadline, with ties broken by the lowest ``cohort``.

A span depends only on which turns are pending at its start. No deadline is ever missed, so these
belong to each cohort's latest round. The backlog, the number of turns pending before a slot, can be
derived from the shares alone, and the pending turns are always those with the lowest priority. Each
span's initial state can therefore be computed independently, and the result matches a sequential
run.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SLOTS_PER_SPAN = 256
_SPANS_PER_TASK = 512


def get_product_type(total_shares: int, slot_count: int) -> str:
    """Return a SQL type that holds a slot or round index times a share without overflow."""
    return "long" if (slot_count + 3) * total_shares < 2**63 else "decimal(19, 0)"


def build_schedule(cohorts: DataFrame, total_shares: int, slot_count: int) -> DataFrame:
    """Assign a ``cohort`` and that cohort's ``turn`` index to each ``slot`` below ``slot_count``.

    Each row of ``cohorts`` has a unique ``cohort`` number, a positive ``share`` and a positive
    ``members`` count. ``share * members`` must sum to ``total_shares``. The cost per slot is linear
    in the number of cohorts.
    """
    spark = cohorts.sparkSession
    product_type = get_product_type(total_shares, slot_count)
    total_sql = f"CAST({total_shares} AS {product_type})"
    # Computing a span's initial state costs as much as scheduling one slot per cohort.
    span_size = max(_SLOTS_PER_SPAN, cohorts.count())
    span_count = slot_count // span_size + 1
    partition_count = min(
        span_count,
        max(spark.sparkContext.defaultParallelism, span_count // _SPANS_PER_TASK),
    )
    cohort = F.struct(
        "cohort", F.col("share").cast(product_type).alias("share"), "members"
    )
    spans = (
        spark.range(0, slot_count, span_size, partition_count)
        .toDF("start")
        .crossJoin(F.broadcast(cohorts.agg(F.collect_list(cohort).alias("cohorts"))))
    )
    latest_round = F.struct("due", "c.cohort", "c.share", "c.members", "rounds", "room")
    return (
        _get_latest_rounds(spans, total_sql, span_size)
        # The rows are few but expensive, so prevent AQE from coalescing them into one partition.
        .repartition(partition_count, "start")
        .groupBy("start")
        .agg(F.sort_array(F.collect_list(latest_round), asc=False).alias("cohorts"))
        .selectExpr(
            f"inline({_build_turns_sql(total_sql, f'least(start + {span_size}, {slot_count})')})"
        )
    )


def _get_latest_rounds(spans: DataFrame, total_sql: str, span_size: int) -> DataFrame:
    """Return the released ``rounds`` count and latest ``due`` slot per ``start`` and cohort ``c``.

    ``room`` is the minimum backlog since the latest release. It is an upper bound on the number of
    pending turns released then or earlier.
    """

    def build_round_count_sql(slot: str) -> str:
        return f"(({slot} * c.share + {total_sql} - 1) DIV {total_sql})"

    backlogs_sql = f"""
        transform(sequence(start, greatest(start - {span_size} + 1, 0), -1), slot ->
            aggregate(cohorts, -slot, (turns, c) -> turns + c.members * {build_round_count_sql("slot")})
        )"""
    age_sql = f"start - (rounds - 1) * {total_sql} DIV c.share"
    round_window = Window.partitionBy("c.cohort", "rounds").orderBy("start")
    return (
        spans.withColumn("backlogs", F.expr(backlogs_sql))
        .select("start", "backlogs", F.explode("cohorts").alias("c"))
        .withColumn("rounds", F.expr(build_round_count_sql("start")))
        .withColumn("due", F.expr(f"(rounds * {total_sql} + c.share - 1) DIV c.share"))
        .withColumn(
            "room",
            F.expr(
                f"array_min(slice(backlogs, 1, int(least({age_sql}, {span_size}))))"
            ),
        )
        .select(
            "start",
            "c",
            "rounds",
            "due",
            F.min("room").over(round_window).alias("room"),
        )
    )


def _build_turns_sql(total_sql: str, end_sql: str) -> str:
    """Build the SQL that schedules turns from ``start`` up to but excluding ``end_sql``.

    The ``cohorts`` array must be sorted with the lowest priority first.
    """
    # Transforming a single-element array binds a value to a name, so it is evaluated only once.
    max_pending_sql = """
        least(c.members, array_min(
            transform(cohorts, (other, i) -> IF(other.room >= c.room, queue.free[i], NULL))
        ))"""
    initial_served_sql = f"""
        aggregate(
            cohorts,
            struct(cohorts.room AS free, array_repeat(0L, 0) AS served),
            (queue, c) -> transform(array({max_pending_sql}), waiting -> struct(
                transform(
                    cohorts, (other, i) -> queue.free[i] - IF(other.room >= c.room, waiting, 0)
                ) AS free,
                concat(queue.served, array(c.rounds * c.members - waiting)) AS served
            ))[0]
        ).served"""
    next_round_sql = "(state.served[i] DIV c.members)"
    earliest_deadline_sql = f"""
        array_min(transform(cohorts, (c, i) -> IF(
            {next_round_sql} * {total_sql} < (slot + 1) * c.share,
            struct(
                (({next_round_sql} + 1) * {total_sql} + c.share - 1) DIV c.share AS due,
                bigint(c.cohort) AS cohort,
                i AS place
            ),
            NULL
        )))"""
    return f"""
        aggregate(
            sequence(start, {end_sql} - 1),
            struct(
                {initial_served_sql} AS served,
                CAST(array() AS array<struct<slot: long, cohort: long, turn: long>>) AS turns
            ),
            (state, slot) -> transform(array({earliest_deadline_sql}), chosen -> struct(
                transform(state.served, (count, i) -> count + int(i = chosen.place)) AS served,
                concat(state.turns, array(struct(
                    slot AS slot, chosen.cohort AS cohort, state.served[chosen.place] AS turn
                ))) AS turns
            ))[0],
            state -> state.turns
        )"""
