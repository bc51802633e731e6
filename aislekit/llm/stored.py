"""Intermediate tables in the shared folder, which outlive lost executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from aislekit.sources.files import fresh_run_dir
from aislekit.sources.storage import remove_own

#: For each open block of ``working_tables``, the folders that it removes.
_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("blocks", default=())


def _write(df: DataFrame, name: str, blocks: tuple[list[str], ...]) -> DataFrame:
    path = fresh_run_dir(df.sparkSession, f"corpus/{name}")
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared output root and read it back."""
    return _write(df, name, _blocks.get())


def lasting(df: DataFrame, name: str) -> DataFrame:
    """Like ``stored``, for a result that is still needed after the present block of ``working_tables``."""
    return _write(df, name, _blocks.get()[:-1])


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Tables that are stored inside the block are removed at its end."""
    own: list[str] = []
    before = _blocks.set((*_blocks.get(), own))
    try:
        yield
    finally:
        _blocks.reset(before)
        for path in own:
            remove_own(spark, path)
