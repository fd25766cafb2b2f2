"""Structured Streaming merges of landing feeds.

A landing feed is read as a file stream. Each micro-batch is parsed on the
executors and written to its own folder, ``deltas/batch=<id>``, together
with the batch's quarantined landings. A folder is overwritten if its batch
is replayed after a failure, and the stream's checkpoint records which
batches are complete, so a restart resumes without loss and without
applying a batch twice.

Every delta row carries its landing sequence. The current table is the
stored table merged with all deltas by "highest sequence wins" (or "first
stored wins" for plays), which gives the same result for any arrival order
or grouping of landings, replays and late arrivals included. Deltas are
small, append-only and partitioned by batch; :func:`apply_new_deltas` saves
what they change in the stored table, each batch once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from diamondlake.operators import maintenance as M
from diamondlake.sources import feeds
from diamondlake.sources.tables import table_schema
from diamondlake.sources.writer import stage

Parser = Callable[[DataFrame], DataFrame]


def _batch_writer(root: str, feed_name: str, parse: Parser):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Both writes draw on the parsed batch, so it is kept until they are done.
        read = feeds.read_landings(batch, feed_name).persist()
        q = feeds.payload_quarantine({feed_name: read})
        q.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        parse(read).write.mode("overwrite").parquet(f"{root}/deltas/batch={batch_id}")
        read.unpersist()
    return write_batch


def landing_stream(spark: SparkSession, feed_path: str, feed_name: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """The stream of a folder that receives landing files (subfolders included).

    A single landed Parquet file is read as a one-file stream.
    """
    reader = spark.readStream.schema(table_schema(feed_name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if feed_path.endswith(".parquet"):
        return reader.option("basePath", feed_path.rsplit("/", 1)[0]).parquet(feed_path + "*")
    return reader.option("recursiveFileLookup", "true").parquet(feed_path)


def run_stream(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], state_root: str,
               continuous: bool = False):
    """Start (or resume) a stream whose batches ``write_batch`` saves, with its progress in ``state_root``.

    With ``continuous`` false the stream processes what has landed and stops
    (an available-now trigger); otherwise it keeps running and the caller
    owns the returned query.
    """
    writer = (stream.writeStream.foreachBatch(write_batch).outputMode("append")
              .option("checkpointLocation", f"{state_root}/_checkpoint"))
    if continuous:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_landing_stream(spark: SparkSession, feed_path: str, feed_name: str, parse: Parser,
                       state_root: str, files_per_batch: int | None = None,
                       continuous: bool = False):
    """Start (or resume) the stream of one landing folder into ``state_root``."""
    return run_stream(landing_stream(spark, feed_path, feed_name, files_per_batch),
                      _batch_writer(state_root, feed_name, parse), state_root, continuous)


def written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a folder (none before its first write)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def deltas(spark: SparkSession, state_root: str, schema: StructType) -> DataFrame:
    """All delta rows written so far (empty with the given schema before the first batch)."""
    return written(spark, f"{state_root}/deltas", schema).select(*schema.names)


def quarantined(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.parquet(f"{state_root}/quarantine").drop("batch")


def same_key(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    """Join condition on keys that may be NULL."""
    return reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in keys])


def apply_new_deltas(spark: SparkSession, state_root: str, schema: StructType, keys: list[str],
                     order: list[str], save: Callable[[DataFrame], None]) -> None:
    """Hand ``save`` the rows that changed since the last call: per key the greatest ``order``.

    Each call adds the keys and order it applied as ``applied/upto=<batch>``, so applied
    batches are not read again and a late, older landing changes nothing. It does so
    after ``save``; a stop in between only saves the same rows again.
    """
    fields = [*keys, *order]
    applied = written(spark, f"{state_root}/applied",
                      StructType([*(schema[c] for c in fields), StructField("upto", LongType())]))
    upto = applied.agg(F.max("upto")).first()[0]
    new = written(spark, f"{state_root}/deltas", StructType([*schema.fields, StructField("batch", LongType())])).filter(
        F.col("batch") > F.lit(-1 if upto is None else upto))
    newest = new.agg(F.max("batch")).first()[0]
    if newest is None:
        return
    latest = feeds.latest_by_key(new.drop("batch"), keys, order, [c for c in schema.names if c not in keys])
    # A row without order marks a call that changed nothing.
    past = applied.filter(F.col(order[0]).isNotNull()).groupBy(*keys).agg(F.max(F.struct(*order)).alias("past"))
    changed = stage(spark, latest.join(past, same_key(latest, past, keys), "left").filter(
        F.col("past").isNull() | (F.struct(*order) > F.col("past"))).select(*[latest[c] for c in schema.names]), "stream-changes")
    save(changed)
    marker = spark.createDataFrame([tuple(None for _ in fields)], StructType(
        [StructField(c, schema[c].dataType) for c in fields]))
    changed.select(*fields).unionByName(marker).write.mode("overwrite").parquet(f"{state_root}/applied/upto={newest}")


# ---- the three feeds ---------------------------------------------------------------------

# Each parser also merges its batch: one row per key, the latest landing
# winning, with the landing sequence kept so that later merges across
# batches still pick the highest sequence whatever the arrival order.

def boxscore_parser(games: DataFrame) -> Parser:
    """Merged batting lines of a batch: per (game, player) the highest sequence, then line."""
    def parse(batch: DataFrame) -> DataFrame:
        lines = feeds.ingest_batting(batch, games, replays_once=False)
        cols = [c for c in lines.columns if c not in ("game_id", "player_id")]
        return feeds.latest_by_key(lines, ["game_id", "player_id"], ["sequence", "line_no"], cols)
    return parse


def play_parser(games: DataFrame) -> Parser:
    """Plays of a batch: per (game, play index) the latest landing's first play."""
    def parse(batch: DataFrame) -> DataFrame:
        plays = feeds.known_plays(batch, games, replays_once=False).drop("key").withColumn("neg_pos", -F.col("pos"))
        cols = [c for c in plays.columns if c not in ("game_id", "at_bat_index", "neg_pos")]
        return feeds.latest_by_key(plays, ["game_id", "at_bat_index"], ["sequence", "neg_pos"], cols)
    return parse


def schedule_parser() -> Parser:
    """Schedule entries of a batch: per feed game id the latest landing's last entry."""
    def parse(batch: DataFrame) -> DataFrame:
        rows = feeds.parse_schedule(batch)
        cols = [c for c in rows.columns if c != "game_pk"]
        return feeds.latest_by_key(rows, ["game_pk"], ["sequence", "pos"], cols)
    return parse


def batting_state(stored: DataFrame, delta_rows: DataFrame, games: DataFrame) -> DataFrame:
    """Stored lines merged with every parsed landing line, highest sequence winning."""
    return M.upsert_batting_lines(stored, delta_rows, games)


def play_state(stored: DataFrame, delta_rows: DataFrame, games: DataFrame) -> DataFrame:
    """Stored plays plus one row per new (game, play index) from the latest landing."""
    return M.append_plays(stored, delta_rows, games)


def games_state(stored: DataFrame, delta_rows: DataFrame) -> DataFrame:
    """Stored games merged with the latest schedule entry per feed game id."""
    current = feeds.latest_by_key(delta_rows, ["game_pk"], ["sequence", "pos"], feeds.SCHEDULE_COLUMNS)
    return M.upsert_games(stored, current)
