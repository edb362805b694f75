"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityline.session import ensure_checkpoint_dir, import_package_on_workers, work_root
from cityline.sources.tables import table_path

#: A word is a run of characters other than ASCII white space. ``bytes.split()`` cuts UTF-8 text
#: at exactly these characters.
WORD = r"[^\x20\x09-\x0D]+"

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a tables folder. Python workers find this package where the session's process has it."""
    ensure_checkpoint_dir(spark)
    import_package_on_workers(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder and read from there: what follows doesn't compute it again.

    Nothing needs the shuffles behind ``df`` after that, so their files are freed at once.
    """
    spark, path = df.sparkSession, work_root(df.sparkSession)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def utf8(text: str) -> Column:
    """A text column as UTF-8 bytes, null as empty: what the Python helpers below the plans take."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def small_batches(texts: Iterable[bytes], most_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """Texts in lists of about ``most_bytes`` at most, so that work on a list has bounded memory; longer texts come alone."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > most_bytes:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str], rows: int = 2500) -> Iterator[pd.DataFrame]:
    """Cut a stream of frames sorted by ``keys`` so that no group spans two, at about ``rows`` rows or one larger group."""
    batches = (batch.iloc[at:at + rows] for batch in batches for at in range(0, len(batch), rows))
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        if held:
            last, first = held[-1][keys].iloc[-1], batch[keys].iloc[0]
            if not last.equals(first):
                yield pd.concat(held, ignore_index=True)
                held = []
        tail = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        start = len(batch) - int(tail[::-1].argmin() if not tail.all() else len(batch))
        if start:
            yield pd.concat([*held, batch.iloc[:start]], ignore_index=True)
            held = []
        held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)
