"""Near-duplicate vectors by a search graph over overlapping shards.

Equal vectors collapse first.  Each other vector goes to the shards of its nearest
centroids.  No two centroids are close to each other, so a group of near copies stays in
one shard, however large it is.  A shard links every vector to near ones, pruned so that no
neighbour is much closer to another neighbour than to the vector itself.  The neighbour
lists of a vector from all its shards are united.  Every vector is then searched for:
greedily from the shard's medoid and from its own node, and on through the graph as long as
there are vectors close enough to lead to further links.  Each link is verified in double
precision.  A shard with a large group of near copies, nearly all of them linked to each
other, is cut into blocks instead, and each pair of blocks is compared in a task of its own.

An audit then compares some of the vectors with all others.  If too many of their links
were missed, the vectors go to more shards, in the end all to one.

Only vectors with equal labels are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm.batches import stored
from basketlake.llm.components import components, local_stars

MIN_COSINE = 0.93
#: Vectors per centroid, and the most centroids; the centroids go to every task.
SHARD_VECTORS = 600
MAX_CENTROIDS = 8_192
#: Shards that a vector belongs to at first, and how many times more it gets if links are missed.
OVERLAP = 2
WIDER = 4
#: Shards with more near copies of their centroid, or so many times more vectors of any kind,
#: are compared in blocks of at most about ``BLOCK``.  All others are searched.
LARGE_SHARD = SHARD_VECTORS // 2
LOOSER = 32
BLOCK = 8_192
NEIGHBOURS = 24
#: A neighbour is dropped if another one is this much closer to it than the vector is.
SLACK = 1.2
#: How many of the best vectors a greedy search expands, and the cosine above which it
#: expands all.
BEAM = 16
RANGE_COSINE = 0.85
#: Vectors whose links are counted by comparison with all others, and the share to be found.
AUDITED = 2_048
MIN_RECALL = 0.9
#: Cosines that one step of a direct comparison holds.
STEP_COSINES = 1_000_000
MEMBERS = "node bigint, label bigint, width int, copies bigint, unit array<double>"
FOUND = "node bigint, links bigint, tied_to bigint"


def comparable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of vectors that can have links.

    Left out: a null label or vector, null or non-finite components, and length zero.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias(
        "embedding")).where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    return rows.where(F.exists("embedding", lambda x: x != 0))


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Each comparable vector once: its smallest ``vec_id``, its copies, and unit length."""
    rows = comparable(vectors).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    # Scaled by the largest component first, squares neither overflow nor vanish.
    rows = rows.withColumn("top", F.array_max(F.transform("embedding", lambda x: F.abs(x))))
    rows = rows.withColumn("unit", F.expr("transform(embedding, x -> x / top)"))
    length = F.sqrt(F.aggregate("unit", F.lit(0.0), lambda total, x: total + x * x))
    return rows.withColumn("length", length).select(
        "node", "label", F.size("unit").alias("width"), "copies", "embedding",
        F.expr("transform(unit, x -> x / length)").alias("unit"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def apart(units: np.ndarray) -> np.ndarray:
    """Places of vectors of which no two are within ``RANGE_COSINE``, first ones first."""
    left, kept = np.ones(len(units), bool), []
    while left.any():
        kept.append(int(left.argmax()))
        left &= units @ units[kept[-1]] < RANGE_COSINE
        left[kept[-1]] = False
    return np.array(kept)


def centroids_of(nodes: DataFrame) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """Shard numbers and centroids for each label and width.

    They are the vectors with the smallest hashed ids of all, without those close to others.
    """
    picked = nodes.orderBy(F.xxhash64("node")).limit(
        min(MAX_CENTROIDS, nodes.count() // SHARD_VECTORS + 1)).toPandas()
    found = {}
    for key, own in picked.groupby(["label", "width"]):
        units = np.stack(own["unit"])
        kept = apart(units)
        found[key] = own.index.to_numpy()[kept], units[kept]
    return found


def sharded(nodes: DataFrame, centroids: dict, overlap: int = OVERLAP) -> DataFrame:
    """``nodes`` once for each of its shards, with ``shard`` and all its ``shards``.

    ``close`` marks near copies of a centroid.  A label with no more than ``overlap``
    centroids has one shard, in which every vector may be one.
    """
    centroids = {key: own for key, own in centroids.items() if len(own[0]) > overlap}
    shared = nodes.sparkSession.sparkContext.broadcast(centroids)

    def run(batches):
        for batch in batches:
            labels, widths = (batch.column(i).to_numpy() for i in (1, 2))
            found: list = [None] * len(labels)
            close = np.ones(len(labels), bool)
            for label, width in set(zip(labels.tolist(), widths.tolist())):
                rows = np.flatnonzero((labels == label) & (widths == width))
                if (label, width) not in shared.value:
                    for i in rows:
                        found[i] = [-1]
                    continue
                shards, middles = shared.value[label, width]
                units = _matrix(pa.chunked_array([batch.column(4).take(pa.array(rows))]))
                for start in range(0, len(rows), 1024):
                    cosines = units[start:start + 1024] @ middles.T
                    near = np.argsort(-cosines, axis=1)[:, :overlap]
                    close[rows[start:start + 1024]] = cosines.max(axis=1) >= RANGE_COSINE
                    for i, own in zip(rows[start:start + 1024], shards[near]):
                        found[i] = sorted(own.tolist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.list_(pa.int64())), pa.array(close)],
                [*batch.schema.names, "shards", "close"])

    rows = nodes.withColumn("label", F.col("label").cast("bigint")).mapInArrow(
        run, f"{MEMBERS}, shards array<bigint>, close boolean")
    return rows.withColumn("shard", F.explode("shards"))


def pruned_neighbours(units: np.ndarray) -> list[np.ndarray]:
    """For each vector, near ones in different directions."""
    lists = []
    for start in range(0, len(units), 256):
        cosines = units[start:start + 256] @ units.T
        cosines[np.arange(len(cosines)), start + np.arange(len(cosines))] = -2
        k = min(3 * NEIGHBOURS, len(units) - 1)
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k] if k else np.empty((len(cosines), 0), int)
        for own, all_cosines in zip(near, cosines):
            own = own[np.argsort(-all_cosines[own], kind="stable")]
            # Distances between unit vectors, squared.
            apart = 2 - 2 * (units[own] @ units[own].T)
            away, left, kept = 2 - 2 * all_cosines[own], np.ones(len(own), bool), []
            while left.any() and len(kept) < NEIGHBOURS:
                i = int(left.argmax())
                kept.append(i)
                left &= SLACK ** 2 * apart[i] > away
                left[i] = False
            lists.append(own[kept])
    return lists


def search(units: np.ndarray, neighbours: np.ndarray, min_cosine: float) -> list[np.ndarray]:
    """The places of all found vectors within ``min_cosine`` of each vector, without itself.

    ``neighbours`` has a row of places for each vector, filled up with -1.
    """
    n, found = len(units), []
    medoid = int((units @ units.mean(axis=0)).argmax())
    step = max(1, min(512, 4_000_000 // n))
    for first in range(0, n, step):
        queries = np.arange(first, min(first + step, n))
        rows = np.arange(len(queries))
        cosines = np.full((len(queries), n), -2.0)
        cosines[rows, medoid] = units[queries] @ units[medoid]
        cosines[rows, queries] = 1
        waiting = cosines > -2
        active = rows
        while len(active):
            ahead = np.where(waiting[active], cosines[active], -2)
            best = ahead.argmax(axis=1)
            value = ahead[np.arange(len(active)), best]
            # The weakest vector that still belongs to the beam.
            k = min(BEAM, n) - 1
            bar = -np.partition(-cosines[active], k, axis=1)[:, k]
            going = (value > -2) & (value >= np.minimum(bar, RANGE_COSINE))
            active, best = active[going], best[going]
            waiting[active, best] = False
            reached = neighbours[best]
            row, column = np.nonzero(reached >= 0)
            query, place = active[row], reached[row, column]
            new = cosines[query, place] == -2
            query, place = query[new], place[new]
            cosines[query, place] = np.einsum("ij,ij->i", units[queries[query]], units[place])
            waiting[query, place] = True
        cosines[rows, queries] = -2
        found += [np.flatnonzero(own >= min_cosine) for own in cosines]
    return found


def graph(members: DataFrame) -> DataFrame:
    """``node`` and its ``neighbours``, united over the shards it belongs to."""
    def build(shard: pa.Table) -> pa.Table:
        nodes, lists = shard["node"].to_numpy(), []
        lists = [nodes[own] for own in pruned_neighbours(_matrix(shard["unit"]))]
        return pa.table({"node": nodes, "neighbours": pa.array(lists, pa.list_(pa.int64()))})

    rows = members.select("label", "width", "shard", "node", "unit").groupBy(
        "label", "width", "shard").applyInArrow(build, "node bigint, neighbours array<bigint>")
    # A node has one list of at most NEIGHBOURS entries from each of its shards.
    return rows.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list(
        "neighbours"))).alias("neighbours"))


def tied(nodes: np.ndarray, copies: np.ndarray, shards: np.ndarray, here: int,
         pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """Links of each node, and ties that connect the linked ones, from pairs of places.

    A pair counts in the first shard that both share.  ``shards`` has a row for each node.
    """
    count, stars = np.zeros(len(nodes), np.int64), [(nodes[:0], nodes[:0])]
    for a, b in pairs:
        earlier = np.zeros(len(a), bool)
        for own in shards.T:
            for other in shards.T:
                earlier |= (own[a] == other[b]) & (own[a] < here)
        a, b = a[~earlier], b[~earlier]
        count += (np.bincount(a, copies[b], len(nodes))
                  + np.bincount(b, copies[a], len(nodes))).astype(np.int64)
        if len(a):
            stars.append(local_stars(nodes[a], nodes[b]))
    low, high = (np.concatenate(x) for x in zip(*stars))
    if len(stars) > 2:
        low, high = local_stars(low, high)
    some = count > 0
    return pa.table({"node": np.concatenate([nodes[some], high]),
                     "links": np.concatenate([count[some], 0 * high]),
                     "tied_to": np.concatenate([nodes[some], low])})


def searched_links(members: DataFrame, min_cosine: float) -> DataFrame:
    """Links within shards, found by searching their graphs."""
    def links(shard: pa.Table) -> pa.Table:
        nodes, units = shard["node"].to_numpy(), _matrix(shard["unit"])
        order = np.argsort(nodes)
        lists = shard["neighbours"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        flat = lists.flatten().to_numpy()
        place = order[np.minimum(np.searchsorted(nodes, flat, sorter=order), len(nodes) - 1)]
        place[nodes[place] != flat] = -1
        table = np.full((len(nodes), sizes.max(initial=1)), -1)
        table[np.repeat(np.arange(len(nodes)), sizes),
              np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = place
        found = search(units, table, min_cosine)
        a = np.repeat(np.arange(len(nodes)), [len(x) for x in found])
        b = np.concatenate([np.empty(0, int), *found])
        # A link found in either direction counts in both.
        pairs = np.unique(np.minimum(a, b) * len(nodes) + np.maximum(a, b))
        return tied(nodes, shard["copies"].to_numpy(), _matrix(shard["shards"]),
                    shard["shard"][0].as_py(), [(pairs // len(nodes), pairs % len(nodes))])

    return members.join(graph(members), "node").groupBy("label", "width", "shard").applyInArrow(
        links, FOUND)


def compared_links(members: DataFrame, min_cosine: float) -> DataFrame:
    """All links within shards of known ``size``, from comparing each pair of blocks."""
    def links(pair: pa.Table) -> pa.Table:
        pair = pair.sort_by("block")
        units, blocks = _matrix(pair["unit"]), pair["block"].to_numpy()
        low, high = pair["low"][0].as_py(), pair["high"][0].as_py()
        end, first = np.searchsorted(blocks, low, "right"), np.searchsorted(blocks, high)

        def near() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            step = max(1, STEP_COSINES // len(units))
            for start in range(0, end, step):
                a, b = np.nonzero(units[start:min(start + step, end)] @ units[first:].T >= min_cosine)
                a, b = a + start, b + first
                yield a[a < b], b[a < b]

        return tied(pair["node"].to_numpy(), pair["copies"].to_numpy(), _matrix(pair["shards"]),
                    pair["shard"][0].as_py(), near())

    blocks = F.ceil(F.col("size") / BLOCK)
    rows = members.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    return rows.withColumn("low", F.least("block", "other")).withColumn(
        "high", F.greatest("block", "other")).groupBy(
        "label", "width", "shard", "low", "high").applyInArrow(links, FOUND)


def recall(nodes: DataFrame, counts: DataFrame, min_cosine: float, audited: int = AUDITED) -> float:
    """The share of links found, by comparing ``audited`` vectors with all of their label.

    ``counts`` has the ``links`` found for each ``node``.
    """
    # Another hash than that of the centroids, whose own links are the easiest to find.
    picked = nodes.orderBy(F.xxhash64("node", F.lit("audit"))).limit(audited).select(
        "node", "label", "width", "copies", "unit").toPandas()
    queries = {key: np.stack(own["unit"]) for key, own in picked.groupby(["label", "width"])}
    shared = nodes.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            labels, widths, copies = (batch.column(i).to_numpy() for i in (1, 2, 3))
            for (label, width), own in shared.value.items():
                rows = np.flatnonzero((labels == label) & (widths == width))
                for start in range(0, len(rows), 1024):
                    some = rows[start:start + 1024]
                    units = _matrix(pa.chunked_array([batch.column(4).take(pa.array(some))]))
                    total += int(((units @ own.T >= min_cosine).sum(axis=1) * copies[some]).sum())
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["links"])

    rows = nodes.select("node", F.col("label").cast("bigint"), "width", "copies", "unit")
    there = sum(row[0] for row in rows.mapInArrow(run, "links bigint").collect())
    there -= int(picked["copies"].sum())
    ids = nodes.sparkSession.createDataFrame([(int(x),) for x in picked["node"]], "node bigint")
    found = counts.join(F.broadcast(ids), "node").agg(F.sum("links")).first()[0] or 0
    return found / there if there > 0 else 1.0


def linked_nodes(nodes: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``node``, its ``links`` and a node it is ``tied_to``, searched until the audit passes."""
    centroids, overlap = centroids_of(nodes), OVERLAP
    most = max((len(own[0]) for own in centroids.values()), default=0)
    key = ["label", "width", "shard"]
    while True:
        members = stored(sharded(nodes, centroids, overlap), "shards")
        sizes = members.groupBy(*key).agg(F.count("*").alias("size"), F.count_if("close").alias("copies_near"))
        dense = (F.col("copies_near") > LARGE_SHARD) | (F.col("size") > LOOSER * LARGE_SHARD)
        sized = members.join(sizes.select(*key, "size", dense.alias("dense")), key)
        found = stored(searched_links(sized.where("not dense"), min_cosine).unionByName(
            compared_links(sized.where("dense"), min_cosine)), "vector-links")
        # With one shard for each label there is nothing wider.
        if overlap >= most or recall(nodes, found, min_cosine) >= MIN_RECALL:
            return found
        overlap *= WIDER


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and groups of all vectors.

    ``n_links`` counts the other vectors linked directly, copies included; ``component_id``
    is the smallest ``vec_id`` reachable over links, and ``kept`` marks the vector that has
    it.  Vectors that cannot be compared (see :func:`comparable`) have no links.  There is
    one row for each row of ``vectors``, also where ids repeat; different vectors with the same
    id share its links.  An empty table gives no rows.
    Other columns are not kept.
    """
    nodes = stored(distinct_vectors(vectors), "vectors")
    found = linked_nodes(nodes.drop("embedding"), min_cosine)
    groups = components(found.where("node <> tied_to").select("node", "tied_to"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    each = nodes.select("node", "copies", "label", "embedding").join(counts, "node", "left").join(
        groups, "node", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component_id", "node").alias("component_id"))
    # Copies find their node by the vector itself, so rows with a repeated id keep apart.
    return vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias(
        "embedding")).join(each, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all vectors of a folder's ``embeddings``."""
    return near_duplicates(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
