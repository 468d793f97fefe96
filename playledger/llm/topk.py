"""Exact nearest vectors by inner product, with the threshold algorithm.

A block of vectors keeps its rows sorted by each dimension.  For a query, all lists are
read from their best end at the same pace; every row met is scored in full.  No row that
hasn't been met can score more than the query's product with the values last read.  Once
the tenth best score exceeds that, the block is done.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.session import checkpointed

BLOCK_ROWS = 8192
QUERY_ROWS = 2048


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and ``v``: components as floor(scale * x); vectors that are null or hold null or non-finite values are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")
    )


class SortedLists:
    """A block of vectors with one sorted list per dimension."""

    def __init__(self, ids, rows):
        import numpy as np

        order = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[order], rows[order]
        self.order = np.argsort(self.rows, axis=0, kind="stable")

    def best(self, own: int, query, k: int) -> tuple[list[int], list[int]]:
        """Ids and scores of the ``k`` best rows but those with id ``own``, ties to smaller ids."""
        import numpy as np

        used = np.flatnonzero(query)
        weights, lists = query[used], self.order[:, used]
        down = weights > 0
        met = np.zeros(len(self.ids), dtype=bool)
        scores = np.full(len(self.ids), np.iinfo(np.int64).min)
        size, depth, step = len(self.ids), 0, 16
        while depth < size:
            end = min(size, depth + step)
            ahead = np.where(down, lists[::-1][depth:end], lists[depth:end])
            new = np.unique(ahead[~met[ahead]]) if len(used) else np.arange(size)
            met[new] = True
            scores[new] = self.rows[new] @ query
            scores[new[self.ids[new] == own]] = np.iinfo(np.int64).min
            bound = int((self.rows[ahead[-1], used] * weights).sum()) if len(used) else -1
            depth, step = end, step * 2
            if size > k and np.partition(scores, size - k)[size - k] > bound:
                break
        valid = np.flatnonzero(met & (self.ids != own))
        top = valid[np.lexsort((self.ids[valid], -scores[valid]))[:k]]
        return self.ids[top].tolist(), scores[top].tolist()


def _packed(rows: DataFrame, blocks: int) -> DataFrame:
    """``rows`` dealt over ``blocks`` blocks of vectors of one length: width, block, ids, v (all vectors end to end)."""
    block = F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(blocks)).cast("int")
    dealt = rows.withColumn("width", F.size("v")).withColumn("block", block)
    packed = dealt.groupBy("width", "block").agg(F.collect_list(F.struct("vec_id", "v")).alias("rows"))
    return packed.select("width", "block", F.col("rows.vec_id").alias("ids"), F.flatten("rows.v").alias("v"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: each query's ``k`` highest inner products among ``vectors``.

    Both tables have vec_id and ``v`` from ``whole_vectors``.  Rows with the query's own id
    take no part; ties go to the smaller vec_id.  Only vectors of the same length are
    compared.  Queries that share an id share one list, which holds a vector once for
    each of them that finds it.

    Every block of vectors goes to one task and stays there; the blocks of queries are
    sent to each of them and pass by one after the other.
    """
    import numpy as np
    import pandas as pd

    vectors, queries = checkpointed(vectors), checkpointed(queries)
    blocks = max(-(-vectors.count() // BLOCK_ROWS), 1)
    kept = _packed(vectors, blocks).withColumn("asks", F.lit(-1))
    asked = _packed(queries, max(-(-queries.count() // QUERY_ROWS), 1)).withColumnRenamed("block", "asks")
    sent = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # More partitions than blocks, so that few tasks get two.
    dealt = kept.unionByName(sent).repartition(4 * blocks, "width", "block").sortWithinPartitions("width", "block", "asks")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, lists = None, None
        for frame in frames:
            for width, block, ids, v, asks in frame[["width", "block", "ids", "v", "asks"]].itertuples(index=False):
                rows = np.asarray(v, dtype=np.int64).reshape(len(ids), width)
                if asks < 0:
                    held, lists = (width, block), SortedLists(np.asarray(ids), rows)
                elif held == (width, block):
                    found = [(own, *lists.best(own, query, k)) for own, query in zip(ids, rows)]
                    yield pd.DataFrame(
                        [(own, i, s) for own, of, scores in found for i, s in zip(of, scores)], columns=["query_id", "vec_id", "score"]
                    )

    found = dealt.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
