"""Running this package's Arrow functions on executors that do not have it installed."""

from __future__ import annotations

import functools
import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import encore

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@functools.cache
def _ship(context: SparkContext) -> None:
    """Give the package's source to all executors, once for each application."""
    root = Path(encore.__file__).parent
    path = os.path.join(tempfile.mkdtemp(prefix="encore-code-"), "encore.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for source in sorted(root.rglob("*.py")):
            archive.write(source, source.relative_to(root.parent))
    context.addPyFile(path)


def map_arrow(df: DataFrame, function: BatchFunction, schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` for functions that import from this package."""
    _ship(df.sparkSession.sparkContext)
    return df.mapInArrow(function, schema)
