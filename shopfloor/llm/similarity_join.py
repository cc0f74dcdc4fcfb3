"""Near-duplicate groups by the Jaccard similarity of word shingles, with no link lost.

1. Documents with equal shingle sets form a class; only classes go on.
2. Two sets at or above the threshold differ in few shingles.  When the hash range is cut into more segments than
   that, some segment is equal in both, so classes that share no equal segment cannot be linked.  Those that share one
   only through a common passage are told apart by parity sketches, which never overstate how much two sets differ;
   where very many share one, they are dealt out as pairs of blocks.  The rest are gathered into neighbourhoods.
3. Neighbourhoods are packed into groups of bounded size; one above that size is dealt out as pairs of blocks.  Within
   a group, each class searches an inverted index for classes that reach the required overlap T: the short lists are
   merged, the long ones only probed by binary search for what the merge has left (DivideSkip).
4. The links' connected components are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.components import connected_components
from shopfloor.llm.samples import hash_sample
from shopfloor.llm.words import NOT_SPACE, column_words, mix
from shopfloor.session import cut_lineage

GROUP_SHINGLES = 1_000_000
CROWD_SAMPLE = 2_000  # texts whose signatures show which ones very many share
CROWD_CLASSES = 20  # classes of that sample from which on a signature is crowded
BLOCK_WORK = 1 << 31  # sketch words read when all classes of a block are compared with each other
_LEVEL_RATIO = 1.6
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LEVEL_BITS = np.uint64(63)  # the low bits of a signature hold its level
_MEETING = ("level", "one", "two", "low", "high")  # classes equal in these are compared: a level, a set of classes, two of its blocks


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, one array a row.

    Words are runs without white space, lower-cased (A-Z).  A text of fewer than ``width`` words, but not none, has
    its whole word sequence as one shingle.
    """
    for _, _, words in column_words(column, NOT_SPACE, lower=True):
        hashes = words.hashes()
        n = len(hashes)
        rolled = np.zeros(max(0, n - width + 1), dtype=np.uint64)
        for k in range(width):
            rolled = mix(rolled * _ODD + hashes[k:k + len(rolled)])
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= width:
                yield np.unique(rolled[a:b - width + 1])
            elif b > a:
                short = np.full(1, b - a, dtype=np.uint64)
                for h in hashes[a:b]:
                    short = mix(short * _ODD + h)
                yield short
            else:
                yield hashes[:0]


def fingerprint(shingles: np.ndarray) -> int:
    """One signed 64-bit value for a set; null stands for the empty set elsewhere."""
    whole = mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], dtype=np.uint64))
    return int(whole.astype(np.int64)[0])


class Segments:
    """Equality signatures of hash-range segments.

    Sizes are cut into levels.  A pair belongs to the level of its larger set; there, two linked sets differ in at most
    ``differ`` shingles, so of ``count`` segments at least ``count - differ`` are equal.  ``count`` leaves room for
    the segments in which a set has nothing; a set with that many empty ones signs their emptiness too.
    """

    def __init__(self, numerator: int, denominator: int):
        self.share = numerator / denominator
        self.table: dict[int, tuple[int, int]] = {}

    def level(self, size: float) -> int:
        return int(math.floor(math.log(size) / math.log(_LEVEL_RATIO) + 1e-9))

    def counts(self, level: int) -> tuple[int, int]:
        if level not in self.table:
            most = _LEVEL_RATIO ** (level + 1)
            differ = int(math.floor((1 - self.share) / (1 + self.share) * 2 * most + 1e-6))
            empty = (differ + 1) * math.exp(-most / _LEVEL_RATIO / (differ + 1))
            self.table[level] = (differ, differ + 1 + math.ceil(empty + 3 * math.sqrt(empty)))
        return self.table[level]

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        """Signatures of one set, on its own level and on the next if a partner can lie there."""
        size = len(shingles)
        own = self.level(size)
        out = []
        for level in range(own, self.level(size / self.share + 1e-6) + 1):
            differ, count = self.counts(level)
            if not differ:
                continue  # only equal sets link at this size
            place = ((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(shingles + np.uint64(level)))])
            edges = np.searchsorted(place, np.arange(count + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(edges))
            tag = np.uint64(level << 32) + full.astype(np.uint64)
            own = mix((sums[edges[full + 1]] - sums[edges[full]]) ^ mix(tag * _ODD))
            if count - len(full) >= count - differ:
                own = np.append(own, mix(np.array([level], dtype=np.uint64)))
            out.append(own & ~_LEVEL_BITS | np.uint64(level))
        return np.concatenate(out) if out else shingles[:0]

    def sketch_words(self, level: int) -> int:
        """Length of a parity sketch on a level, in 64-bit words: at least two bits for each shingle."""
        return 1 << max(0, math.ceil(math.log2(2 * _LEVEL_RATIO ** (level + 1) / 64)))

    def block_classes(self, level: int) -> int:
        """How many classes of a level one block holds."""
        return max(1, math.isqrt(BLOCK_WORK // self.sketch_words(level)))

    def parity(self, shingles: np.ndarray) -> bytes:
        """Whether each bucket of hashes holds an odd number of shingles, for the highest level on which the set signs.

        Two sets' sketches differ in at most as many bits as the sets differ in shingles.
        """
        bits = 64 * self.sketch_words(self.level(len(shingles) / self.share + 1e-6))
        odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        return np.packbits(odd.astype(np.uint8)).tobytes()

    def near_pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Edges that connect, within each run of rows equal in the columns of ``_MEETING``, all classes that may be linked.

        A class not within the level's difference of any leader becomes one.  Each class is tied to the leaders within
        twice that difference, so of two linked classes the later one is tied to the leader of the earlier.  Of leaders
        that are connected already, one edge is enough, so there are fewer edges than rows.
        """
        group, leaders, names = None, np.empty((0, 1), dtype=np.uint64), []
        for batch in batches:
            pairs = []
            for own, parity, level, *rest in zip(*(batch.column(c).to_pylist() for c in ("class", "parity", *_MEETING))):
                if group != (level, *rest):
                    group, names = (level, *rest), []
                    differ, words = self.counts(level)[0], self.sketch_words(level)
                    leaders, part = np.empty((4, words), dtype=np.uint64), np.empty(4, dtype=np.int64)
                sketch = np.bitwise_xor.reduce(np.frombuffer(parity, dtype=np.uint64).reshape(-1, words), axis=0)
                distance = np.bitwise_count(leaders[:len(names)] ^ sketch).sum(axis=1, dtype=np.int64)
                near = np.flatnonzero(distance <= 2 * differ)
                parts, at = np.unique(part[near], return_index=True)
                pairs += [(own, names[i]) for i in near[at]]
                if len(parts) > 1:
                    part[:len(names)][np.isin(part[:len(names)], parts)] = parts[0]
                if not (distance <= differ).any():
                    if len(names) == len(leaders):
                        leaders, part = np.concatenate([leaders, leaders]), np.concatenate([part, part])
                    leaders[len(names)], part[len(names)] = sketch, parts[0] if len(parts) else len(names)
                    names.append(own)
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], names=["a", "b"])


def shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct (signature, class) rows whose signature another class has too, or which are ``crowded``.

    Rows come sorted by signature and class, all of a signature that is not crowded together.  One row is held back
    until the next is known, so memory does not grow with a signature's classes.
    """
    def rows(signature, owner, kept):
        return pa.RecordBatch.from_arrays([pa.array(signature[kept]), pa.array(owner[kept])], names=["signature", "class"])

    held = (np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0, dtype=bool))
    for batch in batches:
        own = (batch.column("signature").to_numpy(), batch.column("class").to_numpy(), batch.column("crowded").to_numpy(zero_copy_only=False))
        signature, owner, kept = (np.concatenate(x) for x in zip(held, own))
        if not len(signature):
            continue
        new = np.concatenate([[True], (signature[1:] != signature[:-1]) | (owner[1:] != owner[:-1])])
        signature, owner, kept = signature[new], owner[new], kept[new]
        same = signature[1:] == signature[:-1]
        kept[1:] |= same
        kept[:-1] |= same
        held = signature[-1:], owner[-1:], kept[-1:]
        yield rows(signature[:-1], owner[:-1], kept[:-1])
    yield rows(*held)


def meetings(shared: DataFrame, segments: Segments) -> DataFrame:
    """Where the classes of distinct ``shared(signature, class)`` rows meet: any two with a common signature do at least once.

    Copies share many segments, so signatures with the same classes on a level count once.  More classes than a block
    holds are dealt into blocks, of which every two meet.
    """
    sets = shared.groupBy("signature").agg(
        F.bit_xor(F.xxhash64("class")).alias("one"), F.bit_xor(F.xxhash64("class", F.lit(1))).alias("two"), F.count("*").alias("n"))
    level = F.col("signature").bitwiseAND(F.lit(int(_LEVEL_BITS))).cast("int")
    most = F.element_at(F.array(*(F.lit(segments.block_classes(i)) for i in range(int(_LEVEL_BITS) + 1))), F.col("level") + 1)
    alike = shared.join(sets, "signature").select(level.alias("level"), "one", "two", "n", "class").distinct()
    dealt = alike.withColumn("blocks", F.ceil(F.col("n") / most).cast("int")).withColumn(
        "block", F.pmod(F.xxhash64("class", F.lit(2)), F.col("blocks")).cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 or block <> other").select(
        "level", "one", "two", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "class")


def _key(docs: DataFrame, doc_id: str, text: str):
    """What finds a document again: its id, or for rows without one a hash of the text."""
    return F.coalesce(F.col(doc_id).cast("string"), F.concat(F.lit("#"), F.xxhash64(text).cast("string")))


def _merge_groups(group: pd.DataFrame, numerator: int, denominator: int) -> pd.DataFrame:
    """Links within one group: each class with its group's root and the documents it is linked with."""
    group = group.drop_duplicates(["class", "side"])
    sets = [np.frombuffer(x, dtype=np.uint64) for x in group["shingles"]]
    order = np.argsort([len(x) for x in sets], kind="stable")
    sets = [sets[i] for i in order]
    classes, copies, side = (group[c].to_numpy()[order] for c in ("class", "copies", "side"))
    n, size = len(sets), np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(n), size)
    values = np.concatenate(sets)
    by_value = np.lexsort((owner, values))
    owner, ordered = owner[by_value], values[by_value]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    first = np.concatenate([np.flatnonzero(new), [len(ordered)]])
    lists = np.empty(len(values), dtype=np.int64)
    lists[by_value] = np.cumsum(new) - 1
    length = np.diff(first)
    posting = (np.cumsum(new) - 1) * n + owner  # sorted: lists in order, owners ascending
    begin = np.concatenate([[0], np.cumsum(size)])
    parent = np.arange(n)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = np.zeros(n, dtype=np.int64)
    for x in range(n):
        own = lists[begin[x]:begin[x + 1]]
        own = own[length[own] > 1]
        need = -(-numerator * size[x] // denominator)  # least overlap with any set not larger than x
        if len(own) < need:
            continue
        own = own[np.argsort(length[own])]
        reach = np.cumsum(length[own])
        skip = np.arange(need)  # long lists left out of the merge
        merged = reach[len(own) - 1 - skip]
        cost = merged + 20 * skip * np.minimum(merged / (need - skip), n)
        skipped = int(np.argmin(cost))
        short, long = own[:len(own) - skipped], own[len(own) - skipped:]
        spans = length[short]
        at = np.repeat(first[short] - (np.cumsum(spans) - spans), spans) + np.arange(int(spans.sum()))
        found = owner[at]
        found = found[found < x]
        if len(found) > n // 8:
            seen = np.bincount(found, minlength=x)
            mates = np.flatnonzero(seen >= need - skipped)
            seen = seen[mates]
        else:
            mates, seen = np.unique(found, return_counts=True)
            mates, seen = mates[seen >= need - skipped], seen[seen >= need - skipped]
        fits = (denominator * size[mates] >= numerator * size[x]) & ((side[mates] != side[x]) | (side[x] < 0))
        mates, seen = mates[fits], seen[fits]
        if len(mates) and len(long):
            probe = (long[:, None] * n + mates[None, :]).reshape(-1)
            place = np.minimum(np.searchsorted(posting, probe), len(posting) - 1)
            seen = seen + (posting[place] == probe).reshape(len(long), -1).sum(axis=0)
        mates = mates[denominator * seen >= numerator * (size[x] + size[mates] - seen)]
        links[x] += copies[mates].sum()
        links[mates] += copies[x]
        for y in mates:
            a, b = root(x), root(int(y))
            parent[max(a, b)] = min(a, b)
    return pd.DataFrame({"class": classes, "root": classes[[root(i) for i in range(n)]], "links": links})


def jaccard_groups(docs: DataFrame, width: int = 5, at_least: tuple[int, int] = (80, 100),
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document row: id, ``n_shingles``, ``component_id`` and ``n_links``.

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``at_least`` (a fraction).  ``component_id`` is the least id reachable by links, the document's own included;
    ``n_links`` is the number of other rows it is linked with.  Texts that are null or have no words have an empty set
    and are linked with nothing.  Repeated rows are copies of each other and linked.  Rows without an id take part and
    get their group's least id, null if no member has one.
    """
    numerator, denominator = at_least
    source = docs.select(F.col(doc_id).alias("id"), _key(docs, doc_id, text).alias("key"), F.col(text).cast("string").alias("text"))

    def sketch(batches):
        segments = Segments(numerator, denominator)
        for batch in batches:
            rows = [(len(s), fingerprint(s), segments.parity(s)) if len(s) else (0, None, None) for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), pa.array([r[0] for r in rows], pa.int64()),
                 pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.binary())],
                names=["id", "key", "n_shingles", "class", "parity"])

    kind = docs.schema[doc_id].dataType.simpleString()
    sketches = cut_lineage(source.mapInArrow(sketch, f"id {kind}, key string, n_shingles bigint, class bigint, parity binary"), "sketches")
    classes = sketches.where("class is not null").groupBy("class").agg(
        F.min("id").alias("least_id"), F.min("key").alias("key"), F.count("*").alias("copies"))

    def sign(batches, crowds=np.empty(0, dtype=np.int64)):
        segments = Segments(numerator, denominator)
        for batch in batches:
            seen = set()
            signatures, owners = [], []

            def packed():
                all_ = np.concatenate(signatures).view(np.int64)
                return pa.RecordBatch.from_arrays([pa.array(all_), pa.array(np.concatenate(owners)), pa.array(np.isin(all_, crowds))], names=["signature", "class", "crowded"])

            for shingles in shingle_sets(batch.column("text"), width):
                if len(shingles) and (own := fingerprint(shingles)) not in seen:
                    seen.add(own)
                    signatures.append(segments.sign(shingles))
                    owners.append(np.full(len(signatures[-1]), own))
                    if len(signatures) == 500:
                        yield packed()
                        signatures, owners = [], []
            if signatures:
                yield packed()

    # Signatures are shuffled once and found in sorted runs.  Those that a sample shows to be shared by very many classes need
    # no run to prove it, so their rows are dealt out evenly; any that the sample misses are found like all others.
    signed = "signature bigint, class bigint, crowded boolean"
    crowds = hash_sample(source, CROWD_SAMPLE, "key").select("text").mapInArrow(sign, signed).groupBy("signature").agg(
        F.countDistinct("class").alias("n")).where(F.col("n") >= CROWD_CLASSES).select("signature").collect()
    crowds = np.sort(np.array([x.signature for x in crowds], dtype=np.int64))
    dealt_by = F.when(F.col("crowded"), F.xxhash64("signature", "class")).otherwise(F.col("signature"))
    shared = cut_lineage(source.select("text").mapInArrow(lambda batches: sign(batches, crowds), signed).repartition(dealt_by).sortWithinPartitions(
        "signature", "class").mapInArrow(shared_runs, "signature bigint, class bigint"), "shared")
    parities = sketches.where("class is not null").groupBy("class").agg(F.min("parity").alias("parity"))
    near = connected_components(meetings(shared, Segments(numerator, denominator)).join(parities, "class").repartition(*_MEETING).sortWithinPartitions(
        *_MEETING, "class").mapInArrow(lambda batches: Segments(numerator, denominator).near_pairs(batches), "a bigint, b bigint"))

    members = near.select(F.col("vertex").alias("class"), F.col("root").alias("near")).join(classes, "class").join(
        sketches.groupBy("class").agg(F.max("n_shingles").alias("size")), "class")
    members = cut_lineage(members, "members")
    sizes = members.groupBy("near").agg(F.sum("size").alias("weight"))
    total = sizes.agg(F.sum("weight")).first()[0] or 0
    bins = max(1, math.ceil(total / GROUP_SHINGLES))
    blocks = F.ceil(F.col("weight") / GROUP_SHINGLES).cast("int")
    block = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = members.join(sizes.withColumn("blocks", blocks), "near").withColumn("block", block)
    whole = dealt.where("blocks = 1").select("class", "key", "copies", F.lit(-1).alias("side"), F.concat(
        F.lit("bin "), F.pmod(F.xxhash64("near"), F.lit(bins)).cast("string")).alias("group"))
    parts = dealt.where("blocks > 1").select("*", other.alias("other")).select(
        "class", "key", "copies",
        F.when(F.col("block") == F.col("other"), -1).otherwise((F.col("block") > F.col("other")).cast("int")).alias("side"),
        F.concat_ws(" ", "near", F.least("block", "other"), F.greatest("block", "other")).alias("group"))

    def expand(batches):
        for batch in batches:
            rows = [(i, s.tobytes()) for i, (s, own) in enumerate(zip(shingle_sets(batch.column("text"), width), batch.column("class").to_pylist()))
                    if len(s) and fingerprint(s) == own]
            taken = batch.take(pa.array([r[0] for r in rows], pa.int64())).drop_columns(["text"])
            yield taken.append_column("shingles", pa.array([r[1] for r in rows], pa.binary()))

    wanted = members.select("class", "key", "copies")
    filled = source.select("key", "text").join(wanted.hint("merge"), "key").select("class", "text").mapInArrow(
        expand, "class bigint, shingles binary")
    grouped = filled.join(whole.union(parts), "class").select("class", "copies", "side", "group", "shingles")
    found = cut_lineage(grouped.groupBy("group").applyInPandas(
        lambda g: _merge_groups(g, numerator, denominator), "class bigint, root bigint, links bigint"), "links")
    roots = connected_components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    linked = classes.join(roots.withColumnRenamed("vertex", "class"), "class", "left").join(links, "class", "left").select(
        "class", "least_id", F.coalesce("root", "class").alias("root"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    least = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labels = linked.join(least, "root").select("class", "component_id", "n_links")
    return sketches.join(labels, "class", "left").select(
        F.col("id").alias(doc_id), "n_shingles",
        F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
