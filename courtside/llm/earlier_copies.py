"""Removes byte strings that an earlier document has, by the longest earlier match of each suffix.

In the sorted order of all suffixes, the longest match of a suffix with an earlier document is with
the nearest suffix before it, or after it, that belongs to an earlier document.  Only matches of
``LENGTH`` bytes count, so suffixes need to be sorted, and told apart, no further than that.

No task holds all suffixes.  Every string of ``LENGTH`` bytes has one anchor: of the shorter strings
within it, the one with the least hash.  The same string has the same anchor in every document, so
suffixes are dealt out by anchor, and those with different anchors never need comparing.  Neighbouring
suffixes mostly share their anchor and travel as one stretch of text.  Stretches whose anchor occurs
only once stay at home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.components import BitFilter
from courtside.llm.texts import BYTES, gather, mixed, slices
from courtside.session import written

#: Bytes of the shortest match, and of an anchor.
LENGTH, ANCHOR = 50, 16
#: Suffixes that a task works on at once, if a single anchor has no more.
AT_ONCE = 1_000_000
#: Bytes of text whose anchors are sought at once; few enough for a processor's cache.
STEP = 1 << 16
#: Bits of the hashes that tell which suffixes may have an equal one.
HASH_BITS = 22
#: Anchors that occur more often have their suffixes compared one by one, over many tasks.
COMMON = 50_000
SPAN = "doc_id long, version int, start long, stop long"


# ---------------------------------------------------------------- anchors
def anchors(letters: np.ndarray) -> np.ndarray:
    """The anchor of each string of ``LENGTH`` bytes, as a number of 32 bits.

    Different anchors may share a number, which only makes their suffixes meet in vain.
    """
    least, width, span = BYTES[letters], 1, LENGTH - ANCHOR + 1
    while width < ANCHOR:  # from the hashes of strings to those of strings twice as long
        least, width = mixed(least[:-width]) + least[width:], 2 * width
    least, width = mixed(least), 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    return (mixed(np.minimum(least[: len(least) - (span - width)], least[span - width :])) >> np.uint64(32)).astype(np.int32)


def anchor_filter(found: DataFrame, bits: int) -> BitFilter:
    """Which anchors may be among the given ones."""
    return BitFilter(found.select(F.shiftleft(F.col("anchor").cast("long"), 32).alias("anchor")), "anchor", bits)


def stretches(text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of suffixes with the same anchor: ``letters``, then row, start, stop and anchor of each run.

    ``start`` and ``stop`` are places in ``letters``, which holds the texts of all rows.
    """
    sizes = pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = np.frombuffer(b"".join(text.drop_null().cast(pa.binary()).to_pylist()), np.uint8)
    ends = np.cumsum(sizes)
    for begin in range(0, max(len(letters) - LENGTH + 1, 0), STEP):
        chosen = anchors(letters[begin : begin + STEP + LENGTH - 1])
        # A run ends with its anchor, and with its row's last suffix; those that reach into the next row are left out.
        inside = slice(*np.searchsorted(ends, [begin, begin + len(chosen) + LENGTH], "right"))
        new = np.ones(len(chosen) + 1, bool)
        new[1:-1] = chosen[1:] != chosen[:-1]
        for border in (ends[inside] - begin, ends[inside] - begin - LENGTH + 1):
            new[border[(border > 0) & (border < len(chosen))]] = True
        edges = np.flatnonzero(new)
        first, last = edges[:-1], edges[1:] - 1
        rows = np.searchsorted(ends, first + begin, "right")
        whole = first + begin + LENGTH <= ends[rows]
        first, last, rows = first[whole], last[whole], rows[whole]
        yield letters, rows, first + begin, last + begin + LENGTH, chosen[first]


def cut(letters: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The given parts of a text as an array of binary values."""
    sizes = stops - starts
    offsets = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters[places])]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def occurrences(known: DataFrame) -> DataFrame:
    """``anchor`` and its number of runs, for all that have several."""

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for _, _, _, _, found in stretches(part.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(found)], names=["anchor"])

    return known.mapInArrow(list_anchors, "anchor int").groupBy("anchor").count().where("count > 1")


def parts(known: DataFrame, wanted: BitFilter, unwanted: BitFilter | None, single: bool) -> DataFrame:
    """The runs of suffixes whose anchors are wanted, or with ``single`` each of their suffixes."""
    sent = known.sparkSession.sparkContext.broadcast((wanted, unwanted))

    def list_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, unwanted = sent.value
        for part in slices(batches):
            ids, versions = part.column("doc_id"), part.column("version")
            sizes = pc.fill_null(pc.binary_length(part.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            begins = np.cumsum(sizes) - sizes
            for letters, rows, starts, stops, found in stretches(part.column("text")):
                kept = wanted.may_hold(found.astype(np.int64) << 32)
                if unwanted is not None:
                    kept &= ~unwanted.may_hold(found.astype(np.int64) << 32)
                rows, starts, stops, found = rows[kept], starts[kept], stops[kept], found[kept]
                if single:
                    counts = stops - starts - LENGTH + 1
                    places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                    starts, rows, found = np.repeat(starts, counts) + places, np.repeat(rows, counts), np.repeat(found, counts)
                    stops = starts + LENGTH
                columns = [pa.array(found), ids.take(pa.array(rows)), versions.take(pa.array(rows))]
                columns += [pa.array(starts - begins[rows]), cut(letters, starts, stops)]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "doc_id", "version", "start", "part"])

    return known.mapInArrow(list_parts, "anchor int, doc_id long, version int, start long, part binary")


# ---------------------------------------------------------------- matches
def nearest_earlier(owners: np.ndarray, new: np.ndarray) -> np.ndarray:
    """For each item the nearest one before it with a smaller owner, or -1; none is sought beyond a ``new`` item."""
    found = np.where(new, -1, np.arange(-1, len(owners) - 1))
    late = np.flatnonzero(found >= 0)
    while len(late := late[owners[found[late]] >= owners[late]]):
        found[late] = found[found[late]]
        late = late[found[late] >= 0]
    return found


def has_earlier(letters: np.ndarray, places: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether the ``LENGTH`` bytes from each place also stand at a place with a smaller owner."""
    # Eight bytes at a time tell suffixes apart; the last eight overlap those before them.
    eight = np.lib.stride_tricks.sliding_window_view(letters, 8).view(">u8")[:, 0]
    keys = [eight[places + i].astype(np.uint64) for i in (*range(0, LENGTH - 8, 8), LENGTH - 8)]

    # Most suffixes share their hash with none of another owner, and need no place in the order.
    hashes = keys[0]
    for key in keys[1:]:
        hashes = mixed(hashes) + key
    hashes = (mixed(hashes) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    seen = np.zeros(1 << HASH_BITS, owners.dtype)
    seen[hashes] = owners
    several = np.zeros(1 << HASH_BITS, bool)
    several[hashes[seen[hashes] != owners]] = True
    found = np.zeros(len(places), bool)
    left = np.flatnonzero(several[hashes])

    keys, owners = [key[left] for key in keys], owners[left]
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
    sorted_owners = owners[order]
    before = nearest_earlier(sorted_owners, new)
    after = nearest_earlier(sorted_owners[::-1], np.append(new[1:], True)[::-1])[::-1]
    found[left[order]] = (before >= 0) | (after >= 0)
    return found


def match_parts(table: pa.Table) -> pa.RecordBatch:
    """The stretches of the parts that stand in an earlier document's part."""
    table = table.combine_chunks()
    column = table.column("part").combine_chunks().dictionary_encode()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    text, texts = column.indices.to_numpy(), column.dictionary
    ids, versions, starts = (table.column(c).to_numpy() for c in ("doc_id", "version", "start"))
    owner = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(owner, text, ids)
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    letters = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    sizes = np.diff(offsets)

    # A part that an earlier document has as a whole is one match; others are matched suffix by suffix.
    whole = ids > owner[text]
    counts = sizes - LENGTH + 1
    of = np.repeat(np.arange(len(texts)), counts)
    places = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    found = has_earlier(letters, offsets[of] + places, owner[of])
    of, places = of[found], places[found]
    new = np.ones(len(of), bool)
    new[1:] = (np.diff(of) != 0) | (np.diff(places) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(of))[: len(first)] - 1
    spans = np.searchsorted(of[first], np.arange(len(texts) + 1))

    rows = np.flatnonzero(~whole)
    repeats = np.diff(spans)[text[rows]]
    which = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats) + np.repeat(spans[text[rows]], repeats)
    rows = np.repeat(rows, repeats)
    begins = np.concatenate([starts[whole], starts[rows] + places[first][which]])
    ends = np.concatenate([starts[whole] + sizes[text[whole]], starts[rows] + places[last][which] + LENGTH])
    rows = np.concatenate([np.flatnonzero(whole), rows])
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[rows], versions[rows], begins, ends)], names=["doc_id", "version", "start", "stop"])


def match_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``match_parts()`` for rows sorted by anchor, some whole anchors at a time."""
    held, suffixes = [], 0
    for batch in batches:
        held.append(batch)
        suffixes += pc.sum(pc.binary_length(batch.column("part"))).as_py() - (LENGTH - 1) * batch.num_rows
        if suffixes >= AT_ONCE:
            table = pa.Table.from_batches(held)
            anchor = table.column("anchor").to_numpy()
            full = int(np.searchsorted(anchor, anchor[-1]))
            if full:
                yield match_parts(table.slice(0, full))
                held, suffixes = table.slice(full).to_batches(), 0
    if sum(batch.num_rows for batch in held):
        yield match_parts(pa.Table.from_batches(held))


def earlier_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text) and the ``spans`` of bytes that an earlier document has."""
    known = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.hash("text").alias("version"), "text")
    several = written(occurrences(known), "anchors")
    common = several.where(F.col("count") > COMMON)
    often = None if common.isEmpty() else anchor_filter(common, bits=22)
    runs = parts(known, anchor_filter(several, bits=26), often, single=False)
    found = runs.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(match_sorted, SPAN)
    if often is not None:
        suffixes = parts(known, often, None, single=True)
        first = suffixes.groupBy("part").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
        later = suffixes.join(written(first.drop("last"), "suffixes"), "part").where("doc_id > first")
        found = found.union(later.select("doc_id", "version", "start", F.col("start") + LENGTH))
    return found.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the ``spans`` of each row; only texts that may have some are shuffled."""
    place = F.xxhash64("doc_id", "version").alias("place")
    sent = docs.sparkSession.sparkContext.broadcast(BitFilter(spans.select(place), "place"))
    rows = docs.select("doc_id", F.hash("text").alias("version"), "text").select("*", place)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sent.value.may_hold(batch.column("place").to_numpy())
            yield batch.set_column(3, "found", pa.array(found, pa.bool_()))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sifted = rows.mapInArrow(sift, f"doc_id {id_type}, version int, text string, found boolean")
    found = sifted.where("found").join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans")
    return found.union(sifted.where("NOT found").select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType)))


def remove_earlier(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of each row.

    Every byte is removed that lies in a string of ``LENGTH`` bytes which also starts in a document with
    a smaller id; ``n_spans`` counts the stretches that this leaves out.  What is kept may end within a
    character.  Null and empty texts have no bytes.  Rows without an id lose nothing and take nothing
    from others, rows that share an id take nothing from each other.  A long text is indexed piece by
    piece.  Other columns have no part in it.
    """
    rows = with_spans(docs, written(earlier_spans(docs), "spans"))

    def remove(doc_id: list[int], text: list[str], spans: list[list[dict] | None]) -> dict:
        found: dict[str, list] = {"doc_id": doc_id, "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for one, lost in zip(text, spans, strict=True):
            letters, kept, end, count = one.encode(), [], 0, 0
            for start, stop in sorted((s["start"], s["stop"]) for s in lost or []):
                if start > end or not count:
                    kept.append(letters[end:start])
                    count += 1
                end = max(end, stop)
            kept.append(letters[end:])
            found["kept"].append(b"".join(kept))
            found["n_bytes"].append(len(letters))
            found["n_removed"].append(len(letters) - len(found["kept"][-1]))
            found["n_spans"].append(count)
        return found

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return gather(
        rows, remove, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def run_earlier_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document stand in earlier ones, and a digest of the rest."""
    found = remove_earlier(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
