"""Reading whole texts in Arrow batches, and remembering what was worked out per word.

Texts travel to Python as UTF-8 bytes.  ``bytes.split()`` cuts at exactly the six
ASCII white-space characters, which is how every job here defines a word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from sys import getsizeof
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A maximal run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Rows and bytes of text handled at once, so that a batch is never held in several forms.
SLICE_ROWS = 128
SLICE_BYTES = 1 << 20
# Bytes of words and values that one memory holds, and of the longest word in it.
MEMORY_BYTES = 32 << 20
LONGEST_KNOWN = 100

TextFunction = Callable[[list[bytes]], dict[str, Any]]


def word_count(text: str = "text"):
    """Number of words of a text column as a long; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no column so called."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(df: DataFrame):
    """128 bits that tell different rows of ``df`` apart, as a struct."""
    # Hashes can't take in maps, so these go as text.
    value = lambda f: F.to_json(F.struct(F.col(f"`{f.name}`"))) if re.search("map<|variant", f.dataType.simpleString()) else F.col(f"`{f.name}`")
    # Hashes skip nulls, so each column is followed by whether it is null.
    values = [v for f in df.schema for v in (value(f), F.col(f"`{f.name}`").isNull())]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows, bounded by number and by the bytes in column ``text``; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        full = int(np.searchsorted(ends, before + SLICE_BYTES, "right"))
        size = min(max(full - start, 1), SLICE_ROWS)
        yield batch.slice(start, size)
        start += size


def map_texts(docs: DataFrame, make: Callable[[], TextFunction], new: str, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns of ``docs``, followed by the columns ``new`` (a DDL list) made from each whole text.

    ``make`` runs once per task and returns the function that gets a list of texts as
    bytes (empty for null) and returns a list or Arrow array for every new column.
    """
    added = StructType.fromDDL(new)
    names, kinds = [f.name for f in added], [f.dataType for f in added]
    hidden = free_name(docs, "_text")
    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("binary").alias(hidden))
    schema = StructType([docs.schema[c] for c in keep] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(k) for k in kinds]
        of = make()
        for batch in batches:
            for part in slices(batch, len(keep)):
                made = of([t or b"" for t in part.column(len(keep)).to_pylist()])
                columns = [made[n] if isinstance(made[n], pa.Array) else pa.array(made[n], t) for n, t in zip(names, types)]
                yield pa.RecordBatch.from_arrays(part.columns[:-1] + columns, names=[*keep, *names])

    return source.mapInArrow(run, schema)


class WordMemory(dict):
    """Values worked out once per word; at most ``most`` or ``MEMORY_BYTES`` are held.

    When half of that is full, words not asked for since the last time are forgotten.
    Long strings seldom come again, so they are worked out each time.
    """

    def __init__(self, find: Callable[[Any], Any], most: int = 200_000):
        super().__init__()
        self.find, self.most, self.held = find, most, 0
        self.older: dict[Any, Any] = {}

    def __missing__(self, word: Any) -> Any:
        value = self.older.pop(word, self)
        if value is self:
            value = self.find(word)
        if len(word) <= LONGEST_KNOWN:
            self.held += getsizeof(word) + getsizeof(value)
            if 2 * len(self) >= self.most or 2 * self.held > MEMORY_BYTES:
                self.older = dict(self)
                self.clear()
                self.held = 0
            self[word] = value
        return value
