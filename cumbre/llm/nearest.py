"""Approximate nearest neighbours by inner product: inverted lists and an adaptive dimension scan.

Vectors are assigned to the list of their closest centroid. A query probes the lists whose
centroids point its way. Within a list, vectors lie rotated and in column blocks: the scan adds
up the inner product block by block, and after each block a candidate is abandoned if a
hypothesis test says that its full product can hardly reach the best ones found so far. After a
random rotation the leading dimensions are a fair sample of all, so the product seen so far,
scaled up, estimates the whole with a known spread. What survives is scored exactly, in double
precision, on the original vectors.

How many lists a query probes is measured, not fixed: on a sample, the fewest that hold the wanted
share of the true neighbours. Neighbours within a sample lie further apart than those in the whole
table, and so in lists further down the order, so a sample rather asks for too many lists.

Equal vectors are searched once and share their result; of each set of equal vectors the k + 1
smallest ids can appear in a result, so no others are kept as candidates. Of equal scores among the
vectors searched, the smaller id comes first. A query probes more lists if those it would search hold
too few vectors. A list longer than
`chunk` rows is dealt out over several tasks, and so are its queries.

Vectors that are null, zero, of another length than most, or that hold null or non-finite
components take no part, neither do rows without an id; they have no result rows. Repeated ids
count as separate rows. An empty table gives an empty result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumbre.llm.text import bounded_sample

BLOCK = 16  # dimensions
RESULT = "query long, candidate long, score double"


def matrix(column: pa.Array | pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def rotation(dims: int, seed: int = 7) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))[0]


def fit_centroids(x: np.ndarray, lists: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Spherical k-means: unit centroids by largest inner product with unit vectors."""
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    c = x[np.random.default_rng(seed).choice(len(x), min(lists, len(x)), replace=False)]
    for _ in range(rounds):
        near = np.concatenate([(part @ c.T).argmax(axis=1) for part in np.array_split(x, -(-len(x) // 4096))])
        total = np.zeros_like(c)
        np.add.at(total, near, x)
        norm = np.linalg.norm(total, axis=1, keepdims=True)
        c = np.where(norm > 1e-12, total / np.maximum(norm, 1e-12), c)
    return c


def enough_probes(x: np.ndarray, queries: np.ndarray, centroids: np.ndarray, k: int, recall: float) -> int:
    """The fewest lists to probe for that share of the queries' k nearest rows of x, themselves left out."""
    own = np.concatenate([(part @ centroids.T).argmax(axis=1) for part in np.array_split(x, -(-len(x) // 4096))])
    held = np.zeros(len(centroids), dtype=np.int64)  # neighbours in the i-th list that a query probes
    for q in np.array_split(queries, -(-len(queries) // 64)):
        top = np.argpartition(-(q @ x.T), min(k, len(x) - 1), axis=1)[:, : k + 1]
        other = (x[top] != q[:, None]).any(axis=2)
        turn = np.argsort(np.argsort(-(q @ centroids.T), axis=1), axis=1)
        held += np.bincount(np.take_along_axis(turn, own[top], axis=1)[other], minlength=len(held))
    return int(np.searchsorted(np.cumsum(held), recall * held.sum())) + 1 if held.any() else len(held)


def scan_list(x: np.ndarray, queries: np.ndarray, k: int, caution: float = 3.0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its up to k best rows of x: query row, rows of x, exact inner products."""
    n, dims = x.shape
    turn = rotation(dims)
    xr, qr = x @ turn, queries @ turn
    cuts = [*range(0, dims, BLOCK), dims]
    blocks = [np.ascontiguousarray(xr[:, a:b]) for a, b in zip(cuts, cuts[1:])]
    size, q_size = np.linalg.norm(x, axis=1), np.linalg.norm(queries, axis=1)
    for i, q in enumerate(qr):
        alive = np.arange(n)
        if n > 4 * k:
            # the first block ranks the candidates; the best of them, fully scored, set the bar
            partial = blocks[0] @ q[:BLOCK]
            likely = np.argpartition(-partial, 2 * k)[: 2 * k]
            bar = np.partition(xr[likely] @ q, len(likely) - k)[len(likely) - k]
            for j, (end, block) in enumerate(zip(cuts[1:], blocks)):
                if j:
                    partial = partial + block[alive] @ q[cuts[j] : end]
                if end < dims:
                    spread = caution * q_size[i] * np.sqrt((1 - end / dims) / end)
                    hopeful = partial * (dims / end) + spread * size[alive] >= bar
                    alive, partial = alive[hopeful], partial[hopeful]
            if len(alive) > k:
                alive = alive[partial >= np.partition(partial, len(alive) - k)[len(alive) - k] - 1e-9 * q_size[i] * size.max()]
        score = (x[alive] * queries[i]).sum(axis=1)
        best = np.argsort(-score, kind="stable")[:k]
        yield i, alive[best], score[best]


def usable(v: Column) -> Column:
    """Neither null nor zero, and all components finite."""
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return v.isNotNull() & finite & F.exists(v, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            lists: int | None = None, probes: int | None = None, sample_rows: int = 50_000, chunk: int = 20_000,
            recall: float = 0.95) -> DataFrame:
    """The k nearest vectors of each query but itself: query_id, rank (from 1), id, score.

    `queries` are rows of `vectors`. The number of lists grows with the square root of the number
    of vectors, up to 8192; centroids are fitted on at most about `sample_rows` vectors. Every
    vector is indexed. Unless `probes` is given, each query probes as many lists as it takes to
    find the share `recall` of the true neighbours.
    """
    spark = vectors.sparkSession
    columns = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")]
    rows = vectors.select(*columns).where(F.col("id").isNotNull() & usable(F.col("v")))
    widths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").head()
    if widths is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    rows = rows.where(F.size("v") == widths["n"])
    asked = queries.select(*columns).where(F.col("id").isNotNull() & usable(F.col("v")) & (F.size("v") == widths["n"]))

    # equal vectors: one representative and the ids that can appear in a result
    nth = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    copies = rows.withColumn("nth", nth).where(F.col("nth") <= k + 1).groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    copies = copies.select(F.col("ids")[0].alias("candidate"), "ids", "v").checkpoint()
    searched = asked.groupBy("v").agg(F.min("id").alias("query")).checkpoint()

    n = copies.count()
    lists = lists or int(min(8192, max(1, n**0.5 / 2)))
    sample = matrix(bounded_sample(copies.select("v"), sample_rows).toArrow().column(0))
    fitted = fit_centroids(sample, lists)
    if probes is None:
        tried = bounded_sample(searched.select("v"), 500).toArrow()
        probes = enough_probes(sample, matrix(tried.column(0)), fitted, k, recall) if tried.num_rows else 1
    centroids = spark.sparkContext.broadcast(fitted)

    def assign(how_many: int, held: np.ndarray | None = None):
        """The closest lists; as many more as it takes to hold k + 1 vectors, if the lists' sizes are given."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            c = centroids.value
            for batch in batches:
                if batch.num_rows:
                    order = np.argsort(-(matrix(batch.column("v")) @ c.T), axis=1, kind="stable")
                    few = np.zeros((len(order), 1)) if held is None else (np.cumsum(held[order], axis=1) < k + 1).sum(axis=1, keepdims=True) + 1
                    row, turn = np.nonzero(np.arange(len(c)) < np.maximum(few, how_many))
                    yield pa.record_batch([batch.column(0).take(pa.array(row)), batch.column("v").take(pa.array(row)), pa.array(order[row, turn].astype(np.int32))], ["id", "v", "list"])
        return run

    index = copies.select(F.col("candidate").alias("id"), "v").mapInArrow(assign(1), "id long, v array<double>, list int").checkpoint()
    held = np.zeros(len(fitted), np.int64)
    for r in index.groupBy("list").count().collect():
        held[r["list"]] = r["count"]
    probed = searched.select(F.col("query").alias("id"), "v").mapInArrow(assign(probes, held), "id long, v array<double>, list int").checkpoint()

    # rows of a list and queries that probe it meet in (row chunk, query chunk) cells
    parts = index.groupBy("list").agg(F.ceil(F.count("*") / chunk).cast("int").alias("row_parts"))
    parts = parts.join(probed.groupBy("list").agg(F.ceil(F.count("*") / chunk).cast("int").alias("query_parts")), "list")

    def cells(side: DataFrame, own: str, other: str) -> DataFrame:
        placed = side.join(parts, "list").withColumn("own", F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
        placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        a, b = ("own", "other") if own == "row_parts" else ("other", "own")
        return placed.select("list", F.col(a).alias("i"), F.col(b).alias("j"), "id", "v")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        left = left.sort_by("id")  # of equal scores the smaller ids are kept
        if left.num_rows and right.num_rows:
            ids, wanted = left.column("id").to_numpy(), right.column("id").to_numpy()
            for i, at, score in scan_list(matrix(left.column("v")), matrix(right.column("v")), k + 1):
                out.append((np.full(len(at), wanted[i]), ids[at], score))
        parts = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(parts, names=["query", "candidate", "score"])

    cell = ["list", "i", "j"]
    found = cells(index, "row_parts", "query_parts").groupBy(*cell).cogroup(cells(probed, "query_parts", "row_parts").groupBy(*cell)).applyInArrow(search, RESULT)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "candidate")
    best = found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)

    # back from representatives to rows: every query with that vector, every copy of a candidate
    per_vector = best.join(copies.select("candidate", "ids"), "candidate").select("query", "score", F.explode("ids").alias("id"))
    nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    per_vector = per_vector.withColumn("nth", nth).where(F.col("nth") <= k + 1).groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct("nth", "id", "score"))).alias("found"))
    named = asked.join(searched, "v").select(F.col("id").alias("query_id"), "query")
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    return named.join(per_vector, "query").select("query_id", F.posexplode(others).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.id").alias("id"), F.col("hit.score").alias("score"))
