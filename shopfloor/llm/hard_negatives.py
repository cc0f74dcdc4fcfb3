"""Hard negatives for contrastive training: close vectors of another label, but clearly less close than a true match.

The search is exact.  Rows are dealt into shards; each shard keeps an inverted multi-index: both halves of a vector are
coded by codebooks of their own, and a pair of codes is a cell.  An anchor's score with any row of a cell is at most the
sum of two half-score bounds (score with the code's centre, plus the anchor's length times the code's radius).  A heap over
the two sorted lists visits the cells from the highest bound down, and stops where no unvisited cell can still hold a
row that belongs into the result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.samples import hash_sample
from shopfloor.session import cut_lineage

SAMPLE_ROWS = 20_000  # rows that the codebooks are fitted on
CODES = 16  # for each half
_STEP_ROWS = 1024  # rows of the next cells that are scored together


def fit_codebook(points: np.ndarray, codes: int = CODES, rounds: int = 10) -> np.ndarray:
    """k-means centres of ``points``, begun from rows at equal steps."""
    centres = points[np.linspace(0, len(points) - 1, min(codes, len(points))).astype(int)].copy()
    for _ in range(rounds):
        own = nearest(points, centres)
        for c in np.unique(own):
            centres[c] = points[own == c].mean(axis=0)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)


class MultiIndex:
    """The rows of one shard by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        self.books, self.half = books, books[0].shape[1]
        codes, self.radii = [], []
        for book, part in zip(books, (vectors[:, :self.half], vectors[:, self.half:])):
            code = nearest(part, book)
            radius = np.full(len(book), -np.inf)  # codes without rows are never visited
            np.maximum.at(radius, code, np.sqrt(((part - book[code]) ** 2).sum(axis=1)))
            codes.append(code)
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.first = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """(bound on the scores of all rows still to come, places, their scores), best cells first."""
        bounds, orders = [], []
        for book, radius, part in zip(self.books, self.radii, (anchor[:self.half], anchor[self.half:])):
            used = np.flatnonzero(radius >= 0)
            bound = book[used] @ part + radius[used] * np.sqrt(part @ part)
            order = np.argsort(-bound)
            bounds.append((bound[order] + 1e-9 * (1 + np.abs(bound[order]))).tolist())
            orders.append(used[order].tolist())
        (a, b), (codes_a, codes_b), width = bounds, orders, len(self.books[1])
        heap = [(-a[0] - b[0], 0, 0)] if a and b else []
        places, waiting = [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(b):
                heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if not j and i + 1 < len(a):
                heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
            cell = codes_a[i] * width + codes_b[j]
            if self.first[cell] < self.first[cell + 1]:
                places.append(np.arange(self.first[cell], self.first[cell + 1]))
                waiting += len(places[-1])
            if waiting >= _STEP_ROWS or waiting and not heap:
                found = np.concatenate(places)
                yield (-heap[0][0] if heap else -math.inf), found, self.vectors[found] @ anchor
                places, waiting = [], 0

    def _best(self, places: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` places of highest score, of equal ones those of least id."""
        if len(places) > most:
            kept = scores >= np.partition(scores, -most)[-most]
            places, scores = places[kept], scores[kept]
        order = np.lexsort((self.ids[places], -scores))[:most]
        return places[order], scores[order]

    def positives(self, own: int, label: int, anchor: np.ndarray, most: int) -> list[tuple[int, float]]:
        """The best rows of the anchor's label, itself left out."""
        best, scores = np.empty(0, dtype=np.int64), np.empty(0)
        for bound, found, new in self.visit(anchor):
            fits = (self.labels[found] == label) & (self.ids[found] != own)
            best, scores = self._best(np.concatenate([best, found[fits]]), np.concatenate([scores, new[fits]]), most)
            if len(best) == most and scores[-1] > bound:
                break
        return list(zip(self.ids[best].tolist(), scores.tolist()))

    def negatives(self, label: int, anchor: np.ndarray, positives: np.ndarray, window: tuple[int, int], most: int) -> list[list[tuple[int, float]]]:
        """For each positive score, the best rows of other labels whose score lies in the window below it (in percent)."""
        kept = [(np.empty(0, dtype=np.int64), np.empty(0)) for _ in positives]
        open_ = [i for i, p in enumerate(positives) if window[0] * p <= window[1] * p]
        for bound, found, new in self.visit(anchor):
            other = self.labels[found] != label
            found, new = found[other], new[other]
            for i in open_:
                fits = (window[0] * positives[i] <= 100 * new) & (100 * new <= window[1] * positives[i])
                if fits.any():
                    kept[i] = self._best(np.concatenate([kept[i][0], found[fits]]), np.concatenate([kept[i][1], new[fits]]), most)
            open_ = [i for i in open_ if 100 * bound >= window[0] * positives[i] and not (len(kept[i][0]) == most and kept[i][1][-1] > bound)]
            if not open_:
                break
        return [list(zip(self.ids[places].tolist(), scores.tolist())) for places, scores in kept]


def _packed(rows: DataFrame, vec_id: str, vector: str, label: str, scale: int) -> tuple[DataFrame, int]:
    """(id, label, vector as bytes of doubles) of all rows that take part, and the number of components."""
    part = rows.select(F.col(vec_id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(
        ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    width = part.agg(F.max(F.size("vector"))).first()[0] or 0

    def pack(batches):
        for batch in batches:
            vectors = batch.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            dense = np.zeros((len(sizes), width))
            dense[np.arange(width) < sizes[:, None]] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array([x.tobytes() for x in dense], pa.binary())], names=["id", "label", "vector"])

    return part.mapInArrow(pack, "id bigint, label bigint, vector binary"), width


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(-1, width)


def _search(rows: DataFrame, anchors: DataFrame, shards: int, books: list[np.ndarray], answer, schema: str) -> DataFrame:
    """Send every anchor to every shard and return what ``answer(index, id, label, vector, known)`` finds there.

    A task reads the rows of a shard, indexes them, and then lets its anchors pass, so it never holds more than one shard.
    """
    width = sum(b.shape[1] for b in books)
    known = "array<struct<id:bigint,score:double>>"
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(0).alias("kind"), "id", "label", "vector", F.lit(None).cast(known).alias("known")).unionByName(
        anchors.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))).alias("shard"), F.lit(1).alias("kind"), "id", "label", "vector", F.col("known").cast(known).alias("known")))

    def run(batches):
        shard, parts, index = None, [], None
        for batch in batches:
            owners = batch.column("shard").to_numpy() * 2 + batch.column("kind").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(owners)) + 1).tolist(), len(owners)]
            found = []
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                piece = batch.slice(a, b - a)
                ids, labels, vectors = piece.column("id").to_numpy(), piece.column("label").to_numpy(), _matrix(piece.column("vector"), width)
                if owners[a] // 2 != shard:
                    shard, parts, index = owners[a] // 2, [], None
                if owners[a] % 2 == 0:
                    parts.append((ids, labels, vectors))
                elif parts or index:
                    index, parts = index or MultiIndex(*(np.concatenate(x) for x in zip(*parts)), books), []
                    for row in zip(ids.tolist(), labels.tolist(), vectors, piece.column("known").to_pylist()):
                        found += answer(index, *row)
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema([(name, pa.int64()) for name in schema.split()]))

    return dealt.repartition("shard").sortWithinPartitions("shard", "kind").mapInArrow(run, ", ".join(f"{name} bigint" for name in schema.split()))


def _first(found: DataFrame, most: int, by: list[str], score: str, row: str) -> DataFrame:
    """The rows ranked 1 to ``most`` within ``by``: highest score first, of equal ones the least id."""
    return found.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), row))).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256,
                        vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score for each anchor (rows where ``is_anchor`` holds).

    Components are multiplied by ``scale`` and rounded down; scores are inner products of the results, exact up to 2^53.
    An anchor's positives are the ``positives`` best other rows of its label.  For each, the ``negatives`` best rows of other
    labels are returned whose score is at least ``window[0]`` and at most ``window[1]`` percent of the positive's.  Equal
    scores are ordered by id.  Rows with a null id or label, or a vector that is null or has a null or non-finite component,
    take no part; shorter vectors are filled up with zeros.  Ids should be unique: rows with an anchor's id are never its
    positives, and of repeated anchors one is searched for.
    """
    packed, width = _packed(rows, vec_id, vector, label, scale)
    packed = cut_lineage(packed, "vectors")
    anchors = packed.join(rows.where(is_anchor).select(F.col(vec_id).cast("bigint").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    sample = _matrix(pa.array([r.vector for r in hash_sample(packed, SAMPLE_ROWS, "id").select("vector").collect()], pa.binary()), width) if width else np.zeros((0, 0))
    books = [fit_codebook(x) if len(x) else x for x in (sample[:, :width // 2], sample[:, width // 2:])]
    # Shards and the rows of a shard both grow with the root of the table, so neither the anchors' copies nor a task get out of hand.
    shards = max(1, math.ceil(math.sqrt(packed.count() / 1000)))

    def find_positives(index, own, own_label, anchor, _):
        return [{"anchor_id": own, "positive_id": i, "positive_score": int(s)} for i, s in index.positives(own, own_label, anchor, positives)]

    def find_negatives(index, own, own_label, anchor, known):
        scores = np.array([k["score"] for k in known])
        return [{"anchor_id": own, "positive_id": k["id"], "negative_id": i, "positive_score": int(k["score"]), "negative_score": int(s)}
                for k, found in zip(known, index.negatives(own_label, anchor, scores, window, negatives)) for i, s in found]

    near = _first(_search(packed, anchors.withColumn("known", F.lit(None)), shards, books, find_positives, "anchor_id positive_id positive_score"),
                  positives, ["anchor_id"], "positive_score", "positive_id")
    known = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").cast("double").alias("score"))).alias("known"))
    hard = _search(packed, anchors.join(known, "id"), shards, books, find_negatives, "anchor_id positive_id negative_id positive_score negative_score")
    return _first(hard, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
