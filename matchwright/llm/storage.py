"""Written intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchwright.session import work_path


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    The result no longer depends on the plan that made it: what follows reads
    committed files, so values fixed by a task (positions, random draws) stay
    fixed and a lost executor costs no earlier work.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
