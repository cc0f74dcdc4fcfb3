"""Removal of long passages that occur more than once anywhere in a corpus, to the byte.

A window is ``length`` consecutive bytes of one text; a byte goes if it lies in a window that also starts elsewhere.

1. Windows are dealt by content.  The least hash among a window's grams of half its length is the same wherever the window
   occurs, so equal windows have equal keys.  Neighbouring windows with one key form a run; runs are the rows that are
   shuffled, about one for every quarter of a window.  Runs that occur whole more than once are settled by counting them.
2. Where a key has different runs, they agree only in part.  Each task keeps a family of suffix arrays over the runs it was
   dealt: a new batch of suffixes is sorted, scanned against every level for equal beginnings, and becomes a level itself;
   levels of about equal size are merged, so there are never more than the logarithm of the batches.  Suffixes are
   sorted by a fingerprint of their first ``length`` bytes, which puts equal ones side by side.
3. The spans found are joined to their texts and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shopfloor.llm.words import mix, text_blocks
from shopfloor.session import cut_lineage

BLOCK_BYTES = 1 << 20
TASK_WINDOWS = 2_000_000  # windows that one task indexes, about
BATCH_WINDOWS = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)


class Fingerprints:
    """64-bit fingerprints of all stretches of given lengths in a block of bytes, from shared prefix sums."""

    def __init__(self, data: np.ndarray):
        padded = np.concatenate([data, np.zeros(16 - len(data) % 8, dtype=np.uint8)])
        self.eight = mix(np.ndarray((len(padded) - 8,), dtype="<u8", buffer=padded, strides=(1,)) + np.uint64(_BASE))
        rows = len(self.eight) // 8
        powers = [np.multiply.accumulate(np.concatenate([np.ones(1, dtype=np.uint64), np.full(rows, x, dtype=np.uint64)])) for x in (_BASE, pow(_BASE, -1, 1 << 64))]
        sums = np.zeros((rows + 1, 8), dtype=np.uint64)
        np.cumsum(self.eight.reshape(rows, 8) * powers[0][:rows, None], axis=0, out=sums[1:])
        self.sums, self.back = sums.reshape(-1), np.repeat(powers[1], 8)

    def of(self, length: int) -> np.ndarray:
        """One for each start; those within ``length`` of the block's end mean nothing."""
        whole = length // 8 * 8
        sums = (self.sums[whole:] - self.sums[:len(self.sums) - whole]) * self.back[:len(self.sums) - whole]
        last = self.eight[length - 8:]
        count = min(len(sums), len(last))
        return mix(sums[:count] * np.uint64(3) + last[:count])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    rows = np.concatenate([values, np.full(-len(values) % width, values.max(), dtype=values.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    behind = np.minimum.accumulate(rows, axis=1).reshape(-1)
    return np.minimum(ahead[:len(values) - width + 1], behind[width - 1:len(values)])


def window_blocks(column: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(row of the first text, offsets of the texts, bytes, starts of windows): longer texts come in several overlapping blocks.

    Offsets are relative to the bytes, and may lie before them.
    """
    for row, data, offsets in text_blocks(column, BLOCK_BYTES):
        last = np.repeat(offsets[1:], np.diff(offsets)) - length  # of each byte's text, where the last window starts
        starts = np.flatnonzero(np.arange(len(data)) <= last)
        for begin in range(0, len(data), BLOCK_BYTES):
            own = starts[np.searchsorted(starts, begin):np.searchsorted(starts, begin + BLOCK_BYTES)]
            if len(own):
                yield row, offsets - begin, data[begin:begin + BLOCK_BYTES + length - 1], own - begin


def content_runs(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one key: key, first start, last start, digest of the windows, whether the run may repeat itself."""
    prints = Fingerprints(data)
    gram = length // 2
    grams = prints.of(gram)[:len(data) - gram + 1]
    at = (sliding_least(grams & ~_LOW | np.arange(len(grams), dtype=np.uint64), length - gram + 1) & _LOW).astype(np.int64)[starts]
    key = grams[at]
    first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (np.diff(starts) > 1)]))
    last = np.concatenate([first[1:], [len(starts)]]) - 1
    return key[first], starts[first], starts[last], np.add.reduceat(mix(prints.of(length)[starts]), first), at[first] != at[last]


class IndexFamily:
    """Suffix arrays of growing sizes.  Suffixes are numbered in the order in which they are added; ``repeated`` is kept for each."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # sorted fingerprints and the suffixes' numbers
        self.flags: list[np.ndarray] = []
        self.size = 0

    def add(self, prints: np.ndarray) -> None:
        order = np.argsort(prints, kind="stable")
        prints, repeated = prints[order], np.zeros(len(prints), dtype=bool)
        equal = prints[1:] == prints[:-1]
        repeated[1:] |= equal
        repeated[:-1] |= equal
        new = np.concatenate([[True], ~equal])
        for known, numbers in self.levels:
            place = np.minimum(np.searchsorted(known, prints), len(known) - 1)
            match = known[place] == prints
            repeated |= match
            new &= ~match
            self._mark(numbers[place[match]])
        flags = np.empty(len(prints), dtype=bool)
        flags[order] = repeated
        self.flags.append(flags)
        self.levels.append((prints[new], order[new] + self.size))
        self.size += len(prints)
        self.levels = [x for x in self.levels if len(x[0])]
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (a, m), (b, n) = self.levels.pop(), self.levels.pop()
            both = np.concatenate([b, a])
            order = np.argsort(both, kind="stable")
            self.levels.append((both[order], np.concatenate([n, m])[order]))

    def _mark(self, numbers: np.ndarray) -> None:
        numbers = np.sort(numbers)
        edges = np.cumsum([0, *(len(f) for f in self.flags)])
        cuts = np.searchsorted(numbers, edges)
        for flags, edge, a, b in zip(self.flags, edges, cuts, cuts[1:]):
            flags[numbers[a:b] - edge] = True

    def repeated(self) -> np.ndarray:
        return np.concatenate([np.zeros(0, dtype=bool), *self.flags])


def _find_runs(length: int):
    def run(batches):
        for batch in batches:
            for row, offsets, data, starts in window_blocks(batch.column("text"), length):
                key, low, high, digest, several = content_runs(data, starts, length)
                text = np.searchsorted(offsets, low, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ref").take(pa.array(row + text)), *(pa.array(x.view(np.int64)) for x in (key, digest)), pa.array(low - offsets[text], pa.int32()), pa.array(high - offsets[text], pa.int32()), pa.array(several)],
                    names=["ref", "key", "digest", "low", "high", "several"])
    return run


def _spread_runs(length: int, ref_type: pa.DataType):
    """The fingerprints of each wanted run's windows, dealt to as many parts as its key needs; ``starts`` is null where a run stays whole."""
    def run(batches):
        for batch in batches:
            for ref, text, wanted in zip(*(batch.column(c) for c in ("ref", "text", "wanted"))):
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                rows = []
                for x in wanted.as_py():
                    count = x["high"] - x["low"] + 1
                    prints = np.concatenate([Fingerprints(data[x["low"] + i:x["low"] + min(i + BLOCK_BYTES, count) + length - 1]).of(length)[:min(BLOCK_BYTES, count - i)] for i in range(0, count, BLOCK_BYTES)])
                    if x["parts"] == 1:
                        rows.append((ref.as_py(), x["key"], 0, x["low"], prints.tobytes(), None))
                        continue
                    part = prints % np.uint64(x["parts"])
                    for p in np.unique(part):
                        own = np.flatnonzero(part == p)
                        rows.append((ref.as_py(), x["key"], int(p), x["low"], prints[own].tobytes(), own.astype(np.int32).tobytes()))
                kinds = (ref_type, pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["ref", "key", "part", "low", "prints", "starts"])
    return run


def _match_runs(length: int, ref_type: pa.DataType):
    """Spans of repeated windows among all runs of a partition."""
    def run(batches):
        family, refs, starts, sizes, waiting = IndexFamily(), [], [], [], []
        for batch in batches:
            for ref, low, prints, places in zip(*(batch.column(c).to_pylist() for c in ("ref", "low", "prints", "starts"))):
                refs.append(ref)
                starts.append((low, places))
                waiting.append(np.frombuffer(prints, dtype=np.uint64))
                sizes.append(len(waiting[-1]))
                if sum(map(len, waiting)) >= BATCH_WINDOWS:
                    family.add(np.concatenate(waiting))
                    waiting = []
        if waiting:
            family.add(np.concatenate(waiting))
        repeated, at = family.repeated(), 0
        for i in range(0, len(refs), 10_000):
            found = []
            for ref, (low, places), size in zip(refs[i:i + 10_000], starts[i:i + 10_000], sizes[i:i + 10_000]):
                hit, at = np.flatnonzero(repeated[at:at + size]), at + size
                own = low + (hit if places is None else np.frombuffer(places, dtype=np.int32)[hit])
                if len(own):
                    # Windows that touch are one span, also where those between them were dealt to another part.
                    edges = np.flatnonzero(np.diff(own) > length)
                    found += zip([ref] * (len(edges) + 1), own[np.concatenate([[0], edges + 1])].tolist(), (own[np.concatenate([edges, [len(own) - 1]])] + length).tolist())
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], t) for k, t in enumerate((ref_type, pa.int32(), pa.int32()))], names=["ref", "start", "end"])
    return run


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(ref, start, end) of repeated passages in ``texts(row, ref, text)``, in bytes; spans of a text may overlap.

    ``ref`` tells texts apart.  ``row`` is not used; it goes along so that a later join of whole rows can reuse the shuffle.
    """
    ref, ref_type = texts.schema["ref"].dataType.simpleString(), to_arrow_type(texts.schema["ref"].dataType)
    runs = cut_lineage(texts.select("ref", "text").mapInArrow(_find_runs(length), f"ref {ref}, key bigint, digest bigint, low int, high int, several boolean"), "runs")
    same = runs.groupBy("key", "digest").agg(F.count("*").alias("n"), F.max("several").alias("several"), F.min(F.struct("ref", "low", "high")).alias("one"))
    same = cut_lineage(same, "same-runs")
    single = F.col("n") == 1
    mixed = same.groupBy("key").agg(F.sum(F.col("one.high") - F.col("one.low") + 1).alias("windows"), F.count("*").alias("kinds"), F.max("several").alias("any"), F.max(single).alias("open")).where(
        "open and (kinds > 1 or any)").select("key", F.ceil(F.col("windows") / TASK_WINDOWS).alias("parts"), "windows")
    mixed = cut_lineage(mixed, "mixed-keys")
    tasks = int((mixed.agg(F.sum("windows")).first()[0] or 0) // TASK_WINDOWS) + int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = same.join(mixed, "key").groupBy(F.col("one.ref").alias("ref")).agg(
        F.collect_list(F.struct("key", "parts", F.col("one.low").alias("low"), F.col("one.high").alias("high"))).alias("wanted"))
    partly = texts.join(wanted, "ref").select("row", "ref", "text", "wanted").mapInArrow(
        _spread_runs(length, ref_type), f"ref {ref}, key bigint, part bigint, low int, prints binary, starts binary").repartition(tasks, "key", "part").mapInArrow(
        _match_runs(length, ref_type), f"ref {ref}, start int, end int")
    whole = runs.join(same.where(~single).select("key", "digest"), ["key", "digest"], "left_semi").select("ref", F.col("low").alias("start"), (F.col("high") + length).alias("end"))
    return whole.union(partly)


def _cut(batches):
    for batch in batches:
        kept, removed, counts, sizes = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            data = memoryview(text.as_buffer() or b"") if text.is_valid else memoryview(b"")
            merged = []
            for s in sorted(((s["start"], s["end"]) for s in spans or ())):
                if merged and s[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], s[1])
                else:
                    merged.append([*s])
            edges = [0, *(x for s in merged for x in s), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes.append(len(data))
            removed.append(len(data) - len(kept[-1]))
            counts.append([{"start": a, "end": b} for a, b in merged])
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(counts, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                                         names=["row", "kept", "n_bytes", "n_removed", "removed"])


def remove_repeats(docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row for each document: columns of ``keep`` (by default the id), ``kept``, ``n_bytes``, ``n_removed``, ``removed``.

    Texts are taken as UTF-8 bytes.  Every byte covered by ``length`` bytes that also start anywhere else goes, the first
    occurrence too; ``kept`` holds the bytes left (a cut may part a character), and ``removed`` the maximal spans cut out.
    Null texts count as empty, and repeated rows as copies of each other.  ``length`` is 64 or more.  Kept columns must not
    have the names of the results.
    """
    keep = [doc_id] if keep is None else keep
    ref = F.struct(F.col(doc_id).alias("id"), F.hash(text).alias("text"))
    rows = docs.select(F.struct(*keep).alias("row"), ref.alias("ref"), F.col(text).alias("text"))
    spans = repeated_spans(rows, length).groupBy("ref").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    span = "array<struct<start:bigint,end:bigint>>"
    kind = rows.schema["row"].dataType.simpleString()
    return rows.join(spans, "ref", "left").select("row", "text", "spans").mapInArrow(
        _cut, f"row {kind}, kept binary, n_bytes bigint, n_removed bigint, removed {span}").select("row.*", "kept", "n_bytes", "n_removed", "removed")
