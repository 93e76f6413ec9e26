"""Running this package's Python code inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from listinglens.sources import filesystem
from listinglens.sources.workspace import shared_dir

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_PREFIX = f"{_PACKAGE_DIR.name}-code-"
_SLICE_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Let executors import the library, once per application, through the shared folder.

    A library that was itself imported from an archive came by ``--py-files``, so they have it.
    """
    context = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        _ARCHIVE_PREFIX in path for path in context.listFiles
    ):
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = filesystem.join(
        shared_dir(spark), f"{_ARCHIVE_PREFIX}{uuid.uuid4().hex}.zip"
    )
    filesystem.write_new(spark, path, content.getvalue())
    context.addPyFile(path)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Cuts a batch into a few megabytes of whole texts each, however large the session makes it."""
    slice_of_text = (
        np.cumsum(pc.binary_length(texts).fill_null(0), dtype=np.int64) // _SLICE_BYTES
    )
    cuts = np.flatnonzero(np.diff(slice_of_text)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(texts)]):
        yield slice(start, end)
        # Arrow would keep over 100 MB of freed buffers for as long as the worker lives.
        pa.default_memory_pool().release_unused()


def apply_to_text[Model](
    spark: SparkSession,
    function: Callable[[Model, str], Any],
    model: Model,
    returns: str,
) -> Column:
    """The column ``function(model, text)``, of the SQL type ``returns``. Null counts as empty.

    ``model`` is broadcast, so its size must be bounded. Only the text column goes to Python, in
    Arrow batches, and only one text at a time becomes a Python string.
    """
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def per_slice(texts: pa.Array) -> pa.Array:
        return pa.array(
            [function(shared.value, text.as_py() or "") for text in texts], arrow_type
        )

    def per_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [per_slice(texts[some]) for some in iter_batch_slices(texts)]
        )

    per_batch.__name__ = function.__name__
    return F.arrow_udf(per_batch, result_type)("text")
