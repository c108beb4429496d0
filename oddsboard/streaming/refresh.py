"""Keep each sport's published board current as snapshot batches land."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsboard.functions.names import non_empty
from oddsboard.functions.odds import decimal_odds, usable_price
from oddsboard.operators.consensus import bet_quotes, best_of
from oddsboard.sources.payloads import outcome_rows

SNAPSHOT_BET = ["sport_key", "snapshot_ts", "event_id", "market_key", "name", "description", "point"]
BOARD_COLUMNS = [*SNAPSHOT_BET, "n_books", "best_book", "best_odds"]


def snapshot_boards(payloads: DataFrame, targets: DataFrame) -> DataFrame:
    """Boards of the (sport, snapshot) pairs in ``targets``, built from those snapshots only.

    Per event the greatest payload id of the snapshot is used, so withdrawn
    quotes disappear; each book's highest decimal price counts, and the best book
    is the highest decimal price, ties to the code-point-first book.
    """
    chosen = payloads.where(F.col("http_status") == 200).join(targets, ["sport_key", "snapshot_ts"], "left_semi")
    latest = chosen.groupBy("sport_key", "snapshot_ts", "event_id").agg(F.max("payload_id").alias("payload_id"))
    rows = outcome_rows(chosen.join(latest.select("payload_id"), "payload_id", "left_semi")).where(
        usable_price(F.col("price"))
    )
    quotes = rows.withColumn("book", F.coalesce(non_empty(F.col("book_title")), F.col("book_key"))).withColumn(
        "price", F.col("price").cast("int")
    ).where(F.col("price") != 0)
    per_book = quotes.repartition(*SNAPSHOT_BET).groupBy(*SNAPSHOT_BET, "book").agg(
        F.max_by("price", F.struct(decimal_odds(F.col("price")), F.col("price"))).alias("price")
    )
    bets = bet_quotes(per_book, SNAPSHOT_BET).withColumn("_best", best_of(F.col("quotes"), "book"))
    return bets.select(
        *SNAPSHOT_BET,
        F.col("n_books").cast("int").alias("n_books"),
        F.col("_best.book").alias("best_book"),
        F.col("_best.price").alias("best_odds"),
    )


PUBLISHED_SCHEMA = "sport_key string, snapshot_ts timestamp, version string"
BOARD_SCHEMA = (
    "sport_key string, snapshot_ts timestamp, event_id string, market_key string, name string, "
    "description string, point double, n_books int, best_book string, best_odds int"
)


def board_version(snapshot_ts: F.Column) -> F.Column:
    """Folder name of one snapshot's board (text, so partition discovery keeps it a string)."""
    return F.concat(F.lit("snap-"), F.date_format(snapshot_ts, "yyyyMMdd'T'HHmmss"))


def _published(spark: SparkSession, out: str) -> DataFrame | None:
    """The newest (sport, snapshot, version) pointer of each sport, or None before the first publication."""
    try:
        pointers = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{out}/published")
    except AnalysisException:
        return None
    newest = pointers.groupBy("sport_key").agg(F.max(F.struct("snapshot_ts", "version")).alias("newest"))
    return newest.select("sport_key", "newest.*")


def start_board_refresh(
    spark: SparkSession,
    folder: str,
    read_payloads: Callable[[], DataFrame],
    out: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Stream manifest rows; per sport rebuild and publish the board when a newer snapshot lands.

    Each (sport, snapshot) board is written once into its own version folder
    under ``out/boards`` and never changed afterwards; the small ``out/published``
    table gets a pointer to it; the newest pointer of a sport counts.  ``read_payloads``
    opens the payload table anew for every batch, so files that landed since the start are
    seen.  A replayed micro-batch rewrites the same version folder and adds the same pointers, so a restart after a
    stop at any point publishes exactly what an uninterrupted run would.  A
    snapshot whose board is empty publishes an empty board.  Manifest rows not
    newer than the published snapshot change nothing.
    """
    from oddsboard.streaming.ingest import file_stream

    stream = file_stream(spark, "snapshot_manifest", folder, pattern, files_per_batch)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("sport_key").agg(F.max("snapshot_ts").alias("snapshot_ts"))
        published = _published(spark, out)
        if published is not None:
            prev = published.select("sport_key", F.col("snapshot_ts").alias("prev_ts"))
            newest = newest.join(prev, "sport_key", "left").where(
                F.col("prev_ts").isNull() | (F.col("snapshot_ts") > F.col("prev_ts"))
            ).drop("prev_ts")
        # At most one row per sport.
        chosen = newest.withColumn("version", board_version(F.col("snapshot_ts"))).collect()
        if not chosen:
            return
        targets = spark.createDataFrame(chosen, PUBLISHED_SCHEMA)
        boards = snapshot_boards(read_payloads(), targets.drop("version")).withColumn("version", board_version(F.col("snapshot_ts")))
        (
            boards.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sport_key", "version")
            .parquet(f"{out}/boards")
        )
        # Pointers are only ever added, so there is no moment without them.
        targets.coalesce(1).write.mode("append").parquet(f"{out}/published")

    writer = stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_boards(spark: SparkSession, out: str) -> DataFrame:
    """The currently published boards of every sport (only the published version folders are read)."""
    published = _published(spark, out)
    try:
        boards = spark.read.parquet(f"{out}/boards")
    except AnalysisException:
        boards = None
    if published is None or boards is None:
        return spark.createDataFrame([], BOARD_SCHEMA)
    return boards.join(published.select("sport_key", "version"), ["sport_key", "version"], "left_semi").select(
        *BOARD_COLUMNS
    )
