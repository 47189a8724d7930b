"""What the operators share: input tables, durable intermediate results and
Python functions over whole Arrow columns."""

from __future__ import annotations

import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinical_lake.session import ensure_checkpoint_dir, input_table, ship_package


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table."""
    return input_table(spark, data_dir, name)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, which all executors
    share: later steps read it back, also after an executor is lost, and its
    Python functions run only once."""
    ship_package(df.sparkSession)
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_column(fn: Callable[[list[bytes]], pa.Array], returns: str) -> Callable[[Column], Column]:
    """A column function over texts. ``fn`` gets the UTF-8 bytes of up to 256
    texts at a time, NULL as empty text. The optimizer may not repeat it in
    another place of the plan, as it would with a deterministic function."""

    def apply(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary()).fill_null(b"")
        parts = [fn(raw.slice(at, 256).to_pylist()) for at in range(0, len(raw), 256)] or [fn([])]
        return pa.concat_arrays(parts)

    apply.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    ship_package(SparkSession.active())
    return F.arrow_udf(apply, returns).asNondeterministic()


def held_out(id_column: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part kept back from training: the CRC-32 of
    its id as text, modulo ``parts``, is ``part``."""
    return F.crc32(F.col(id_column).cast("string")) % parts == part
