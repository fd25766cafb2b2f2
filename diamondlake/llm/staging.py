"""How the jobs over texts hand rows on: staged tables and small batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from diamondlake.session import new_work_dir


_BATCH_ROWS = 512


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The same rows, in a session that hands Python functions 512 of them at a time.

    Texts can be long, and Spark's usual batch of 10,000 would hold too many of
    them in memory at once. The setting stays on for the session; a smaller one is kept.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= _BATCH_ROWS:
        conf.set(name, str(_BATCH_ROWS))
    return docs


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    Later steps, and tasks repeated after an executor is lost, read the files
    and not the plan that made them.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/rows.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
