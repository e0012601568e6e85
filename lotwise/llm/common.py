"""Column expressions and small helpers that the corpus operators share."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.session import ensure_checkpoint_dir

PORTION_CHARS = 2_000_000


def _run_without(codes: Iterable[int]) -> str:
    """A pattern for runs without these characters. Named one by one they are
    looked up in a table, which is several times faster than ranges."""
    return "[^" + "".join(f"\\x{code:02X}" for code in codes) + "]+"


# Runs without ASCII white space.
SPACED_WORD = _run_without([0x20, *range(0x09, 0x0E)])
# Runs of digits, lower-case letters and any characters beyond ASCII.
ALNUM_WORD = _run_without([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only. Texts without characters beyond ASCII take the faster built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, inside a higher-order function too."""
    return F.element_at(F.transform(F.array(value), use), 1)


def unit_interval(*keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys alone, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there from now on."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def portions(batches: Iterator[pd.Series], chars: int = PORTION_CHARS) -> Iterator[pd.Series]:
    """Texts in portions of bounded length, or one at a time where they are longer."""
    for texts in batches:
        portion = texts.str.len().fillna(0).cumsum() // chars
        for _, some in texts.groupby(portion, sort=True):
            yield some
