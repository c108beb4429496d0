"""Landed odds payloads: status triage and flattening to one row per outcome."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD_KEYS = ["payload_id", "book_pos", "market_pos", "outcome_pos"]


#: Partitions of a payload table written by ``write_payloads``.
PAYLOAD_PARTITIONS = ["sport_key", "snapshot_date"]


def write_payloads(payloads: DataFrame, path: str) -> None:
    """Append landed payloads to the table at ``path``, partitioned by sport and UTC snapshot day.

    Read as ``odds_payloads`` it holds the same rows, but slate boards open only the files of the
    sports and days they need.
    """
    (
        payloads.withColumn("snapshot_date", F.to_date("snapshot_ts"))
        .hint("rebalance", *PAYLOAD_PARTITIONS)
        .write.partitionBy(*PAYLOAD_PARTITIONS)
        .mode("append")
        .parquet(path)
    )


def _n_outcomes(bookmakers: Column, priced_only: bool = False) -> Column:
    def number(outcomes: Column) -> Column:
        return F.size(F.filter(outcomes, lambda o: o["price"].isNotNull()) if priced_only else outcomes)

    return F.aggregate(
        F.coalesce(bookmakers, F.array()),
        F.lit(0).cast("bigint"),
        lambda acc, b: acc
        + F.aggregate(
            F.coalesce(b["markets"], F.array()),
            F.lit(0).cast("bigint"),
            lambda acc2, m: acc2 + F.coalesce(number(m["outcomes"]), F.lit(0)),
        ),
    )


def payload_status(payloads: DataFrame) -> DataFrame:
    """Classify each payload: 'ok', 'empty' (200 without books) or 'failed' (any other status).

    Pure projection: nested counts are computed with higher-order functions inside
    the row, so no shuffle and no explode is needed.
    """
    n_books = F.coalesce(F.size("bookmakers"), F.lit(0))
    status = (
        F.when((F.col("http_status") == 200) & (n_books > 0), "ok")
        .when(F.col("http_status") == 200, "empty")
        .otherwise("failed")
    )
    return payloads.select(
        "payload_id",
        "event_id",
        "sport_key",
        "snapshot_ts",
        "http_status",
        status.alias("status"),
        n_books.cast("int").alias("n_books"),
        _n_outcomes(F.col("bookmakers")).alias("n_outcomes"),
    )


def read_odds(payloads: DataFrame) -> DataFrame:
    """Every payload once, with its status and book and outcome counts."""
    return payload_status(payloads)


def quarantined_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads set aside (failed or empty), with the reason."""
    return payload_status(payloads).where(F.col("status") != "ok").withColumnRenamed("status", "reason")


def outcome_rows(
    payloads: DataFrame, keep_null_price: bool = False, carry: Sequence[str] = (), with_nth: bool = False
) -> DataFrame:
    """One row per outcome of the status-200 payloads, with 0-based positions and the columns ``carry``.

    Books, markets and outcomes are opened one after the other where the payload is, so its own
    columns are carried without any join or shuffle.  Missing arrays give no rows.  ``with_nth``
    adds nth, the 0-based place of the outcome among those of its payload.

    Generators have the outer form, as Spark computes an array a second time to filter by its size
    for the other.  What is read of a book or market is taken out before its own array is opened, so
    no outcome carries the array that it comes from.
    """
    extra = [c for c in ("sport_key", "snapshot_ts", "received_at") if c in payloads.columns]
    extra += [c for c in carry if c not in extra]
    usable, keep = payloads.where(F.col("http_status") == 200), ["payload_id", "event_id", *extra]
    if with_nth:
        placed = usable.select(*keep, F.posexplode_outer(_flat_outcomes(keep_null_price)).alias("nth", "outcome"))
        return placed.where(F.col("nth").isNotNull()).select(*keep, "nth", "outcome.*")
    books = usable.select(*keep, F.posexplode_outer("bookmakers").alias("book_pos", "b"))
    books = books.select(*keep, "book_pos", F.col("b.key").alias("book_key"), F.col("b.title").alias("book_title"), F.col("b.markets").alias("markets"))
    of_book = [*keep, "book_pos", "book_key", "book_title"]
    markets = books.select(*of_book, F.posexplode_outer("markets").alias("market_pos", "m"))
    markets = markets.select(*of_book, "market_pos", F.col("m.key").alias("market_key"), F.col("m.outcomes").alias("outcomes"))
    outcomes = markets.select(*of_book, "market_pos", "market_key", F.posexplode_outer("outcomes").alias("outcome_pos", "o"))
    rows = outcomes.select(*keep, "book_pos", "market_pos", "outcome_pos", "book_key", "book_title", "market_key", "o.name", "o.description", "o.price", "o.point")
    return rows.where(F.col("outcome_pos" if keep_null_price else "price").isNotNull())


def _flat_outcomes(keep_null_price: bool) -> Column:
    """All outcomes of a payload in one array, which gives each its place in it.

    Open it with the outer form of a generator: the other makes Spark build the array a second
    time, to filter by its size.
    """
    flat = F.flatten(
        F.transform(
            F.coalesce(F.col("bookmakers"), F.array()),
            lambda b, bi: F.flatten(
                F.transform(
                    F.coalesce(b["markets"], F.array()),
                    lambda m, mi: F.transform(
                        F.coalesce(m["outcomes"], F.array()),
                        lambda o, oi: F.struct(
                            bi.alias("book_pos"),
                            mi.alias("market_pos"),
                            oi.alias("outcome_pos"),
                            b["key"].alias("book_key"),
                            b["title"].alias("book_title"),
                            m["key"].alias("market_key"),
                            o["name"].alias("name"),
                            o["description"].alias("description"),
                            o["price"].alias("price"),
                            o["point"].alias("point"),
                        ),
                    ),
                )
            ),
        )
    )
    return flat if keep_null_price else F.filter(flat, lambda o: o["price"].isNotNull())


#: So many payloads share a partition that a task can sort their outcomes in memory.
PAYLOADS_PER_PARTITION = 1000


def nested_partitions(payloads: DataFrame) -> int:
    """How many partitions to exchange nested ``payloads`` into if their outcomes are flattened afterwards.

    Outcomes take many times the room of the payload they come from.  Spark merges partitions by
    their size before that, unless their number is given, and its tasks would then sort on disk.
    """
    return max(payloads.sparkSession.sparkContext.defaultParallelism, -(-payloads.count() // PAYLOADS_PER_PARTITION))


def by_snapshot(payloads: DataFrame, markets: str = "") -> DataFrame:
    """The usable payloads, those of an event's snapshot in one partition.

    Outcomes flattened afterwards can be grouped by bet or by player within their snapshot without
    another exchange.  Nested they take much less room than one by one.  Only the markets whose key
    starts with ``markets`` are taken along, in their order.
    """
    usable = payloads.where(F.col("http_status") == 200)
    n = nested_partitions(usable)
    if markets:
        offered = F.transform(
            "bookmakers",
            lambda b: F.struct(b["key"].alias("key"), b["title"].alias("title"), F.filter(b["markets"], lambda m: m["key"].startswith(markets)).alias("markets")),
        )
        usable = usable.withColumn("bookmakers", offered)
    return usable.repartition(n, "event_id", "snapshot_ts")


def arriving_outcomes(payloads: DataFrame, markets: str = "") -> DataFrame:
    """``outcome_rows`` of ``by_snapshot`` with ``seq``, which rises with arrival within each snapshot.

    Compared as one number, a partition's outcomes can be grouped in a hash table and need no sort.
    """
    nested = by_snapshot(payloads, markets).sortWithinPartitions("payload_id")
    return outcome_rows(nested).withColumn("seq", F.monotonically_increasing_id())


def numbered_outcomes(payloads: DataFrame) -> DataFrame:
    """``outcome_rows`` with ``seq``, their number from 1 in the order of payload and position.

    An outcome's number is its place in the payload after the outcomes of all earlier payloads.
    So only one narrow row per payload, with its count, is sorted; the outcomes never are.
    """
    from oddsboard.operators.ordering import earlier_total

    usable, snapshot = payloads.where(F.col("http_status") == 200), ["event_id", "snapshot_ts"]
    counts = usable.select("payload_id", _n_outcomes(F.col("bookmakers"), priced_only=True).alias("n"))
    before = usable.select(*snapshot, "payload_id").join(earlier_total(counts, "payload_id", "n", "before"), "payload_id")
    # Joined by snapshot, the payloads are partitioned as ``by_snapshot`` does it.
    of_snapshot = before.groupBy(*snapshot).agg(F.map_from_entries(F.collect_list(F.struct("payload_id", "before"))).alias("befores"))
    placed = usable.repartition(nested_partitions(usable), *snapshot).join(of_snapshot, snapshot).withColumn("before", F.element_at("befores", F.col("payload_id"))).drop("befores")
    rows = outcome_rows(placed, carry=["before"], with_nth=True)
    return rows.withColumn("seq", F.col("before") + F.col("nth") + 1).drop("before", "nth")


OUTCOME_COLUMNS = [
    "payload_id",
    "event_id",
    "book_pos",
    "market_pos",
    "outcome_pos",
    "book_key",
    "book_title",
    "market_key",
    "name",
    "description",
    "price",
    "point",
]


def flatten_outcomes(payloads: DataFrame, with_seq: bool = True) -> DataFrame:
    """Flatten payloads to one row per book, market and outcome; null prices give no row.

    ``seq`` numbers the rows 1..N over the whole output in (payload_id, book_pos,
    market_pos, outcome_pos) order.  Jobs that only need first-wins order use the
    position columns instead.
    """
    if not with_seq:
        return outcome_rows(payloads).select(*OUTCOME_COLUMNS)
    return numbered_outcomes(payloads).select(*OUTCOME_COLUMNS, "seq")
