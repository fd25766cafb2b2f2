"""Writing table states back to a warehouse folder.

Fact tables are partitioned by ``season``; a merge rewrites only the seasons
it touched, using dynamic partition overwrite. A new state is first written
to a staging folder below the shared checkpoint root and read back, so the
final write never reads from the table it replaces and a lost executor
recomputes from the staged files rather than from the whole lineage.

Every write is fitted to the table's declared columns, so a job that
computes only some columns never changes a table's shape.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.session import new_work_dir
from diamondlake.sources.tables import TABLE_DDL, Warehouse, table_path, table_schema

SEASON_PARTITIONED = ("games", "box_scores_batting", "box_scores_pitching", "play_by_play")


def stage(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write df to a fresh folder under the checkpoint root and read it back."""
    path = new_work_dir(spark, purpose) + "/data.parquet"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def touched_seasons(df: DataFrame) -> list[int]:
    """Distinct seasons of a set of changed rows (a list bounded by the number of seasons)."""
    return sorted(r[0] for r in df.select("season").distinct().collect() if r[0] is not None)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Rows shaped as the declared table: columns by name and type, created_at now if absent."""
    if name not in TABLE_DDL:
        return df
    have = set(df.columns)
    cols = []
    for f in table_schema(name).fields:
        if f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "created_at":
            cols.append(F.current_timestamp().alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _clustered(df: DataFrame, name: str) -> DataFrame:
    """Fact rows sorted by season and game within each task (no shuffle).

    The writer needs rows grouped by the partition column anyway; sorting by
    game_id as well gives every written file narrow game_id ranges, so
    lookups by game skip row groups through their min/max statistics.
    """
    if name in SEASON_PARTITIONED:
        return df.sortWithinPartitions("season", "game_id")
    return df


def _stored_files(spark: SparkSession, path: str) -> list[str] | None:
    """Data files of a stored table, or None when there is no readable table at the path."""
    try:
        return spark.read.parquet(path).inputFiles()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def is_season_partitioned(spark: SparkSession, path: str) -> bool:
    """Whether a stored table keeps its rows in ``season=`` partition folders (any file system)."""
    files = _stored_files(spark, path)
    return bool(files) and all("/season=" in f for f in files)


def write_table(spark: SparkSession, df: DataFrame, root: str, name: str,
                seasons: Iterable[int] | None = None) -> None:
    """Save a table state; for season-partitioned tables, only the given seasons.

    A table still stored without season partitions is rewritten whole, once,
    into the partitioned layout; after that only touched seasons are staged and
    written, unless one of them is left without rows.
    """
    path, rows = table_path(root, name), conform(df, name)
    partitioned = name in SEASON_PARTITIONED
    by_season = seasons is not None and partitioned and is_season_partitioned(spark, path)
    if by_season:
        staged = stage(spark, rows.filter(F.col("season").isin(list(seasons))), f"stage-{name}")
        # Overwriting partitions can't empty one.
        by_season = set(touched_seasons(staged)) == set(seasons)
    if not by_season:
        staged = stage(spark, rows, f"stage-{name}")
    w = _clustered(staged, name).write.mode("overwrite")
    if by_season:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partitioned:
        w = w.partitionBy("season")
    w.parquet(path)


def append_rows(df: DataFrame, root: str, name: str) -> None:
    """Append rows to a table, fitted to its declared columns, in the table's own layout.

    A season-partitioned (or new) fact table receives season partitions; a
    table stored without partitions receives plain files, so the folder
    never mixes both layouts. An empty fact table, as created by the
    warehouse set-up, is replaced by the rows in the partitioned layout.
    """
    spark, path = df.sparkSession, table_path(root, name)
    rows = _clustered(conform(df, name), name)
    if name not in SEASON_PARTITIONED:
        rows.write.mode("append").parquet(path)
        return
    files = _stored_files(spark, path)
    if files is None or is_season_partitioned(spark, path):
        rows.write.mode("append").partitionBy("season").parquet(path)
    elif spark.read.parquet(path).limit(1).count() == 0:
        rows.write.mode("overwrite").partitionBy("season").parquet(path)
    else:
        rows.write.mode("append").parquet(path)


class Saver:
    """Saves table states of one job and reports what was written.

    The target is the source warehouse (touched seasons are rewritten in
    place) or another folder, which receives the full state of each table;
    without a target a fresh folder below the checkpoint root is used, so a
    trial run never changes the source.
    """

    def __init__(self, spark: SparkSession, source: str, target: str | None):
        self.spark = spark
        self.target = target or new_work_dir(spark, "load")
        self.in_place = self.target == source
        self.rows: list[tuple[str, DataFrame, str]] = []

    def save(self, name: str, state: DataFrame, changed: DataFrame | None = None) -> None:
        """Write a table state; ``changed`` rows name the seasons to rewrite in place.

        A changed game may have stood in another season, which is rewritten too.
        """
        seasons = None
        if self.in_place and changed is not None and name in SEASON_PARTITIONED:
            key = "game_pk" if name == "games" else "game_id"
            before = Warehouse(self.spark, self.target).table(name).join(
                changed.select(key).distinct(), key, "left_semi")
            seasons = sorted({*touched_seasons(before), *touched_seasons(changed)})
        write_table(self.spark, state, self.target, name, seasons)
        note = "all" if seasons is None else ",".join(map(str, seasons))
        self.rows.append((name, Warehouse(self.spark, self.target).table(name), note))

    def append(self, name: str, rows: DataFrame, stored: DataFrame) -> None:
        """Add new rows: appended in place (inserts only), else written with the stored rows."""
        if not self.in_place:
            self.save(name, conform(stored, name).unionByName(conform(rows, name)))
            return
        staged = stage(self.spark, rows, f"append-{name}")
        append_rows(staged, self.target, name)
        self.rows.append((name, staged, "appended"))

    def side_table(self, name: str, rows: DataFrame, key: list[str]) -> None:
        """Add rows whose key is new to a side table of the target, such as a quarantine."""
        path = table_path(self.target, name)
        if _stored_files(self.spark, path):
            rows = rows.join(self.spark.read.parquet(path).select(*key), key, "left_anti")
        staged = stage(self.spark, rows, f"side-{name}")
        staged.write.mode("append").parquet(path)
        self.rows.append((name, staged, "appended"))

    def summary(self, extra: dict[str, DataFrame] | None = None) -> DataFrame:
        """One row per written table (its row count) and per extra count."""
        out = None
        for name, df, note in self.rows:
            r = df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("item"), "row_count", F.lit(note).alias("detail"))
            out = r if out is None else out.unionByName(r)
        for name, df in (extra or {}).items():
            r = df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("item"), "row_count", F.lit("").alias("detail"))
            out = r if out is None else out.unionByName(r)
        return out
