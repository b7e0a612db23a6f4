"""Shared ways to run a function over the texts of a documents table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Texts handed over at once hold about so many bytes, so a task's memory does not follow its rows.
SLICE_BYTES = 4_000_000
#: Labels of up to so many documents are sent to every executor (16 bytes each); more are shuffled.
SENT_LABELS = 4_000_000
#: Each byte of UTF-8 as folded_words() reads it: ASCII other than letters and digits parts words.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def folded_words(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(FOLDED).split()


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers, each changed so that all its bits depend on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


BYTES = mixed(np.arange(1, 257, dtype=np.uint64) << np.uint64(20))
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


def hashed_words(texts: list[str], lower: bool = False, folded: bool = False) -> list[np.ndarray]:
    """64-bit hashes of each text's words, which ASCII white space parts; ``lower`` folds A-Z.

    With ``folded``, the words are those of folded_words().
    """
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    if folded:
        raw = [t.translate(FOLDED) for t in raw]
    joined = b" ".join([*raw, b""])
    letters = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    at = np.flatnonzero(~SPACES[letters])
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    if not len(first):
        return [np.zeros(0, np.uint64) for _ in texts]
    starts, sizes = at[first], np.diff(first, append=len(at))
    place = at - np.repeat(starts, sizes)
    factors = mixed(np.arange(1, int(sizes.max()) + 1, dtype=np.uint64)) | np.uint64(1)
    found = mixed(np.add.reduceat(BYTES[letters[at]] * factors[place], first))
    ends = np.searchsorted(starts, np.cumsum([len(x) + 1 for x in raw]))
    return np.split(found, ends[:-1])


def slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with at most ``SLICE_BYTES`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(
    docs: DataFrame,
    function: Callable[[list[str]], dict],
    schema: str,
    keep: Iterable[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """One row per document: a struct ``document`` of its columns, then what ``function`` finds.

    ``function`` takes a list of whole texts (null counts as empty) and returns a list or array for
    each column of ``schema``.  ``keep`` names the columns that ``document`` holds, all by default;
    they sit in a struct so that no column of the table can clash with a new one.
    """
    kept = list(docs.columns if keep is None else keep)
    rows = docs.select(F.struct(*[docs[c] for c in kept]).alias("document"), docs[text].alias("text"))
    found = StructType.fromDDL(schema)
    out = StructType([rows.schema["document"], *found.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(found)
        for part in slices(batches):
            values = function([t or "" for t in part.column("text").to_pylist()])
            columns = [pa.array(values[f.name], type=f.type) for f in types]
            yield pa.RecordBatch.from_arrays([part.column("document"), *columns], names=out.names)

    return rows.mapInArrow(run, out)


def rewrite_texts(docs: DataFrame, function: Callable[[list[str]], list[str]]) -> DataFrame:
    """The same rows and columns with each ``text`` as ``function`` returns it; null stays null."""
    found = map_texts(docs, lambda texts: {"new": function(texts)}, "new string")
    new = F.when(F.col("document")["text"].isNotNull(), F.col("new")).alias("text")
    return found.select([new if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def gather(rows: DataFrame, function: Callable[..., dict], schema: str) -> DataFrame:
    """What ``function`` makes of each slice of rows: any number of rows with the columns of ``schema``.

    It takes a list for each column of ``rows``, among them ``text`` with null as empty.
    """
    out = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            columns = {name: part.column(name).to_pylist() for name in part.schema.names}
            columns["text"] = [t or "" for t in columns["text"]]
            values = function(**columns)
            yield pa.RecordBatch.from_arrays([pa.array(values[f.name], type=f.type) for f in to_arrow_schema(out)], names=out.names)

    return rows.mapInArrow(run, out)


def in_part(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the crc32 of the id as text leaves ``part`` modulo ``parts``; false for null ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``doc_id``, ``text`` and a label of 0 or 1; the higher one where an id has both."""
    labels = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias(label))
    way = "broadcast" if labels.count() <= SENT_LABELS else "merge"
    return docs.select("doc_id", "text").join(labels.hint(way), "doc_id")


def spread_sample(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows at most, chosen by a hash of ``doc_id``."""
    every = -(-rows.select("doc_id").count() // size) or 1
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
