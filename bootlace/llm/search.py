"""Exact top-k inner products over integer vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bootlace.llm.stored import stored

HIT_SCHEMA = "query_id long, query_key long, vec_id long, score long"
#: Integers below this are exact as floating-point numbers.
_EXACT = 2.0**53
_LEAST, _MOST = -(2**63), 2**63 - 1
_TOO_LARGE = "an inner product does not fit a long; use a smaller scale"


def integer_vectors(df: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``vec_id``, ``vector`` of floor(scale * x), and its ``length``.

    The integers are held as doubles, which have one for each of them at every size.
    Vectors that are null or hold a null or non-finite component are left out.
    """
    usable = F.col("source").isNotNull() & F.forall(
        "source", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    )
    source = df.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("source")).where(usable)

    def whole(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < _EXACT, F.floor(scaled).cast("double")).otherwise(scaled)

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    return source.select("vec_id", F.transform("source", whole).alias("vector")).withColumn("length", length)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors are filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _lengths(rows: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.sqrt((rows**2).sum(1))


def _scores(queries: np.ndarray, rows: np.ndarray, i: np.ndarray, j: np.ndarray, largest: float) -> np.ndarray:
    """Inner products of queries i and rows j without rounding; none is above ``largest`` in size.
    One below the long range becomes its least value, which no other score may have."""
    if largest < _EXACT:
        return (queries @ rows.T)[i, j].astype(np.int64)
    if largest < 2.0**62 and max(np.abs(queries).max(), np.abs(rows).max()) < 2.0**62:
        return (queries.astype(np.int64) @ rows.astype(np.int64).T)[i, j]
    scores = [sum(int(a) * int(b) for a, b in zip(queries[m].tolist(), rows[n].tolist(), strict=True)) for m, n in zip(i, j, strict=True)]
    if max(scores) > _MOST:
        raise OverflowError(_TOO_LARGE)
    return np.array([max(score, _LEAST) for score in scores], np.int64)


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all rows, strongest first, from the summed
    width x width products that each task sends. Any axes give right results, so
    vectors too long to be squared safely need not take part."""

    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column("vector"), width)
            rows = rows[_lengths(rows) < _EXACT]
            total += rows.T @ rows
        at = np.arange(width * width)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("vector").mapInArrow(gram, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(width * width)
    for cell, value in cells.collect():
        total[cell] = value
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


class _Queries:
    """A block of queries with what pruning needs."""

    def __init__(self, ids: np.ndarray, keys: np.ndarray, vectors: np.ndarray, floor: np.ndarray, rotation: np.ndarray, head: int):
        self.ids, self.keys, self.vectors = ids, keys, vectors
        self.floor = np.where(floor == _LEAST, -np.inf, floor)
        turned = vectors @ rotation
        self.head = turned[:, :head]
        self.tail = _lengths(turned[:, head:])
        self.length = _lengths(vectors)


def _scan(q: _Queries, ids: np.ndarray, rows: np.ndarray, rotation: np.ndarray, head: int, k: int, step: int = 1024):
    """Best k rows of each query that reach its floor, given in descending length of the rows.

    The product of the leading rotated components plus the product of the two
    residual lengths bounds a score from above (Cauchy-Schwarz). A row is scored
    exactly only if its bound reaches the query's k-th score so far, or is not a
    number because the vectors are too long to be squared. Of the exact scores,
    those below the k-th so far are dropped before the rest is sorted. The first
    steps are short, so that few rows are sorted before there is a k-th score.
    """
    best = np.repeat(q.floor[:, None], k, axis=1)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    length = _lengths(rows)
    at, size = 0, min(64, step)
    while at < len(rows):
        part = slice(at, at + size)
        slack = 1e-9 * (q.length * length[at] + 1.0)
        live = np.flatnonzero(~(q.length * length[at] + slack < best[:, 0]))
        if not len(live):
            break
        turned = rows[part] @ rotation
        bound = q.head[live] @ turned[:, :head].T + np.outer(q.tail[live], _lengths(turned[:, head:]))
        reach = ~(bound + slack[live, None] < best[live, :1]) & (q.ids[live, None] != ids[part])
        some = np.flatnonzero(reach.any(axis=0))
        if len(some):
            i, j = np.nonzero(reach[:, some])
            score = _scores(q.vectors[live], rows[part][some], i, j, q.length.max() * length[at])
            high = score >= best[live[i], 0]
            i, vec, score = live[i[high]], ids[part][some[j[high]]], score[high]
            order = np.lexsort((vec, -score, i))
            place = np.arange(len(i)) - np.searchsorted(i[order], i[order])
            top, place = order[place < k], place[place < k]
            found.append((i[top], vec[top], score[top]))
            fresh = np.full((len(best), k), -np.inf)
            fresh[i[top], place] = score[top]
            best = np.sort(np.concatenate([best, fresh], axis=1), axis=1)[:, -k:]
        at, size = at + size, min(2 * size, step)
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none
    i, vec, score = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((vec, -score, i))
    kept = order[np.arange(len(i)) - np.searchsorted(i[order], i[order]) < k]
    return i[kept], vec[kept], score[kept]


def top_products(
    df: DataFrame,
    is_query,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 256,
    head: int = 16,
    block: int = 8192,
    seeds: int = 4096,
) -> DataFrame:
    """The k highest integer inner products of each query row with all other rows.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id. A query never meets rows of its own id; repeated rows are
    candidates each, and a repeated query row is answered once. Shorter vectors
    count as filled up with zeros. Nulls in the id column take no part. Fewer
    candidates than k give fewer rows, none give none. Scores are exact; one among
    the k highest that does not fit a long is an error.

    Rows are sorted by length and cut into blocks. The ``seeds`` longest rows, a
    broadcast of fixed size, give each query a first k-th score. A block of
    queries then meets only blocks whose longest row can still reach the lowest
    such score, and within a pair of blocks rows are pruned one by one.
    """
    vectors = integer_vectors(df, id_column, vector_column, scale).where("vec_id IS NOT NULL")
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    spark = df.sparkSession
    if not width:
        width = 1
    rotation = _rotation(vectors, width)
    longest = vectors.orderBy(F.desc("length"), "vec_id").limit(seeds).toArrow()
    first = spark.sparkContext.broadcast((longest.column("vec_id").to_numpy(), _matrix(longest.column("vector"), width)))

    def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), width)
            floor = np.full(len(ids), _LEAST, np.int64)
            for at in range(0, len(ids), 1024):
                part = slice(at, at + 1024)
                q = _Queries(ids[part], ids[part], rows[part], floor[part], rotation, min(head, width))
                i, _, score = _scan(q, *first.value, rotation, min(head, width), k)
                count = np.bincount(i, minlength=len(q.ids))
                full = np.flatnonzero(count == k)
                floor[at + full] = score[np.searchsorted(i, full, side="right") - 1]
            # a query of no length scores 0 everywhere; one with a floor above 0 needs rows of at least floor / its length
            length = _lengths(rows)
            need = np.where(floor > 0, floor / np.maximum(length, 1e-300) * (1 - 1e-9), 0.0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([need.min() if len(need) else 0.0]), *(pa.array([x.tobytes()], pa.binary()) for x in (ids, batch.column("query_key").to_numpy(), rows, floor))],
                ["need", "q_ids", "q_keys", "q_rows", "q_floor"],
            )

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def out() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            held.clear()
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([table.column("length")[0].as_py()]),
                    pa.array([table.column("vec_id").to_numpy().tobytes()], pa.binary()),
                    pa.array([_matrix(table.column("vector"), width).tobytes()], pa.binary()),
                ],
                ["longest", "ids", "rows"],
            )

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= block:
                yield out()
        if held:
            yield out()

    queries = vectors.where(is_query).dropDuplicates(["vec_id", "vector"]).withColumn("query_key", F.xxhash64("vec_id", "vector"))
    query_blocks = queries.mapInArrow(pack_queries, "need double, q_ids binary, q_keys binary, q_rows binary, q_floor binary").withColumn(
        "query_block", F.monotonically_increasing_id()
    )
    query_blocks = stored(query_blocks, "query-blocks")
    needs = sorted(query_blocks.select("need", "query_block").collect())  # one small row per block of thousands of queries
    row_blocks = (
        vectors.repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id").mapInArrow(pack_rows, "longest double, ids binary, rows binary")
    )
    reachable = F.filter(F.array(*[F.struct(F.lit(n).alias("need"), F.lit(b).alias("id")) for n, b in needs]), lambda x: x["need"] <= F.col("longest")) if needs else F.expr(
        "array(struct(0D AS need, 0L AS id))"
    )
    pairs = row_blocks.withColumn("target", F.explode(reachable)).withColumn("query_block", F.col("target.id")).drop("target", "longest")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, keys, floor = (np.frombuffer(row[c], np.int64) for c in ("q_ids", "q_keys", "q_floor"))
                wanted = np.frombuffer(row["q_rows"]).reshape(-1, width)
                at, rows = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["rows"]).reshape(-1, width)
                for k0 in range(0, len(ids), 1024):
                    part = slice(k0, k0 + 1024)
                    q = _Queries(ids[part], keys[part], wanted[part], floor[part], rotation, min(head, width))
                    i, vec, score = _scan(q, at, rows, rotation, min(head, width), k)
                    yield pa.RecordBatch.from_arrays([pa.array(q.ids[i]), pa.array(q.keys[i]), pa.array(vec), pa.array(score)], ["query_id", "query_key", "vec_id", "score"])

    hits = pairs.join(query_blocks.drop("need"), "query_block").mapInArrow(search, HIT_SCHEMA)
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    fits = F.when(F.col("score") > _LEAST, F.col("score")).otherwise(F.raise_error(F.lit(_TOO_LARGE)).cast("long"))
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", fits.alias("score"))
