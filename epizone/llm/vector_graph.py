"""Near-duplicate vectors by search on a flat graph that is built in overlapping shards.

Vectors go to the shards of their nearest centres.  Each shard links its vectors to near
ones, pruned so that a neighbour reached through a closer one is left out (robust pruning).
The adjacency lists of all shards are united by vector.  Then every vector is searched for:
greedily from the shard's medoid, and from where that ends and the vector itself the search
expands over all edges for as long as it stays in range.  What it finds counts as a link
only if the exact similarity says so.

A crowded vector has more others in the search's range than its list of edges can hold.  Its
edges may all stay in a tight sub-group, and a search would have to visit the whole crowd, so
it is compared with all vectors of its shards instead, in pieces that are tasks of their own.

An audit compares the links of a sample with brute force.  Vectors go to more shards until
enough of them are found; if they never are, all vectors are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epizone.llm.components import connected_components
from epizone.llm.runtime import read_table, stored

MIN_COSINE = 0.95
#: Vectors for each centre, and most centres (they are sent to all tasks).
SHARD_VECTORS, MAX_CENTRES = 300, 32_768
OVERLAP = 4
CANDIDATES, DEGREE, ALPHA = 48, 16, 1.2
#: How far below the wanted similarity the search still expands.
SLACK = 0.1
AUDITED, MIN_RECALL = 400, 0.95
BLOCK = 256
#: Vectors on either side of a task that compares all of them.
PIECE = 4096
#: A shard of so many times the usual size is compared in pieces as a whole.
LARGE = 4
LINKS = "row long, n_links long, near long"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors, one a row, from a list column."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(flat):
        return np.empty((0, 0))
    rows = flat.flatten().to_numpy().reshape(len(flat), -1).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cosines(vectors: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of each vector of ``a`` to the one of ``b`` in the same place."""
    parts = [np.einsum("nd,nd->n", vectors[a[k:k + (1 << 18)]], vectors[b[k:k + (1 << 18)]])
             for k in range(0, len(a), 1 << 18)]
    return np.concatenate(parts) if parts else np.empty(0)


def pruned_neighbours(vectors: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """At most ``DEGREE`` neighbours of each vector (-1: none), by robust pruning; is it crowded."""
    n = len(vectors)
    width = min(CANDIDATES, n - 1)
    near, crowded = np.empty((n, width), np.int64), np.empty(n, bool)
    for at in range(0, n, BLOCK):
        close = vectors[at:at + BLOCK] @ vectors.T
        close[np.arange(len(close)), np.arange(at, at + len(close))] = -2
        near[at:at + BLOCK] = np.argpartition(-close, width - 1, axis=1)[:, :width]
        crowded[at:at + BLOCK] = (close >= least - SLACK).sum(axis=1) > DEGREE
    chosen = np.full((n, DEGREE), -1)
    for at in range(0, n, BLOCK):
        own, mine = near[at:at + BLOCK], vectors[at:at + BLOCK]
        who = np.arange(len(own))
        away = np.sqrt(np.maximum(2 - 2 * np.einsum("nd,ncd->nc", mine, vectors[own]), 0))
        left = away.copy()
        for k in range(DEGREE):
            best = left.argmin(axis=1)
            some = np.isfinite(left[who, best])
            chosen[at + who[some], k] = own[who, best][some]
            between = np.sqrt(np.maximum(2 - 2 * np.einsum(
                "nd,ncd->nc", vectors[own[who, best]], vectors[own]), 0))
            left[ALPHA * between <= away] = np.inf
            left[who, best] = np.inf
    return chosen, crowded


def _build(group: pa.Table, least: float) -> pa.Table:
    """Edges of one shard's graph, both ways, and a row without an edge for each crowded vector."""
    ids = group.column("row").to_numpy()
    a = b = full = np.empty(0, np.int64)
    if len(ids) > 1:
        chosen, crowded = pruned_neighbours(_matrix(group.column("embedding")), least)
        a, k = np.nonzero(chosen >= 0)
        a, b, full = ids[a], ids[chosen[a, k]], ids[crowded]
    return pa.table({"row": np.r_[a, b, full],
                     "near": pa.chunked_array([pa.array(np.r_[b, a]), pa.nulls(len(full), pa.int64())]),
                     "crowded": np.repeat([False, True], [2 * len(a), len(full)])})


def _expand(vectors: np.ndarray, starts: np.ndarray, edges: np.ndarray, least: float,
            queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) pairs of at least ``least`` that the search meets."""
    n = len(vectors)
    medoid = int((vectors @ vectors.sum(axis=0)).argmax())
    at = np.full(len(queries), medoid)
    best = vectors[queries] @ vectors[medoid]
    moving = np.arange(len(queries))
    while len(moving):
        sizes = np.diff(starts)[at[moving]]
        who = np.repeat(moving, sizes)
        to = edges[np.repeat(starts[at[moving]] - (np.cumsum(sizes) - sizes), sizes)
                   + np.arange(sizes.sum())]
        close = _cosines(vectors, queries[who], to)
        order = np.lexsort((close, who))
        last = np.flatnonzero(np.r_[who[order][1:] != who[order][:-1], len(who) > 0])
        who, to, close = who[order][last], to[order][last], close[order][last]
        better = close > best[who]
        moving = who[better]
        at[moving], best[moving] = to[better], close[better]
    seen = np.zeros((len(queries), n), bool)
    who, to = np.r_[np.arange(len(queries)), np.arange(len(queries))], np.r_[at, queries]
    found_a, found_b = [], []
    while len(who):
        fresh = np.unique(who * n + to)
        who, to = fresh // n, fresh % n
        new = ~seen[who, to]
        who, to = who[new], to[new]
        seen[who, to] = True
        close = _cosines(vectors, queries[who], to)
        hit = close >= least
        found_a.append(queries[who[hit]])
        found_b.append(to[hit])
        go = close >= least - SLACK
        who, to = who[go], to[go]
        sizes = np.diff(starts)[to]
        who, to = np.repeat(who, sizes), edges[np.repeat(
            starts[to] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
    return np.concatenate(found_a), np.concatenate(found_b)


def _shards(embeddings: DataFrame, overlap: int) -> DataFrame:
    """``row, copies, embedding, shards``: the nearest centres of each vector, smallest first."""
    n = embeddings.count()
    wanted = min(MAX_CENTRES, -(-n // SHARD_VECTORS))
    sample = embeddings.orderBy(F.xxhash64("row")).limit(wanted).select("embedding").toArrow()
    centres = _matrix(sample.column("embedding"))
    # Of centres close to each other one is enough: it keeps a group of near copies together.
    keep: list[int] = []
    for k in range(len(centres)):
        if not keep or (centres[keep] @ centres[k]).max() < MIN_COSINE - SLACK:
            keep.append(k)
    shared = embeddings.sparkSession.sparkContext.broadcast(centres[keep])

    def assign(batches):
        for batch in batches:
            own = _matrix(batch.column("embedding"))
            width = min(overlap, len(shared.value))
            near = [np.sort(np.argpartition(-(own[k:k + BLOCK] @ shared.value.T), width - 1,
                                            axis=1)[:, :width]) for k in range(0, len(own), BLOCK)]
            shards = pa.array(list(np.concatenate(near)) if near else [], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, shards],
                                             [*batch.schema.names, "shards"])

    return embeddings.mapInArrow(
        assign, "row long, copies long, embedding array<float>, shards array<long>")


def _compared(placed: DataFrame, least: float) -> DataFrame:
    """``row, n_links, near``: links of crowded vectors with all others of their shards.

    A shard is dealt into pieces, and each two of them meet in a task of their own.  Vectors
    that share several shards count in the first; ``near`` is the smallest row reached.
    """
    def compare(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        shard, left, right = (k.as_py() for k in key)
        ids, piece = group.column("row").to_numpy(), group.column("piece").to_numpy()
        copies, crowded = (group.column(c).to_numpy() for c in ("copies", "crowded"))
        shards = group.column("shards").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = np.argsort(ids)
        ids, piece, copies, crowded, shards = (
            x[order] for x in (ids, piece, copies, crowded, shards))
        vectors = _matrix(group.column("embedding"))[order]
        mine, others = np.flatnonzero(piece == left), np.flatnonzero(piece == right)
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        some = max(1, (1 << 24) // shards.shape[1] ** 2)
        targets = vectors[others].T
        for at in range(0, len(mine), BLOCK):
            own = mine[at:at + BLOCK]
            close = (vectors[own] @ targets >= least) & (crowded[own, None] | crowded[others])
            close &= own[:, None] != others
            for x, hits in zip(own, close):
                roots = label[np.r_[x, others[hits]]]
                if (roots != roots[0]).any():
                    joined = np.arange(len(ids))
                    joined[roots] = roots.min()
                    label = joined[label]
            a, b = np.nonzero(close)
            a, b = own[a], others[b]
            for k in range(0, len(a), some):
                x, y = a[k:k + some], b[k:k + some]
                earlier = ((shards[x][:, :, None] == shards[y][:, None, :])
                           & (shards[x] < shard)[:, :, None]).any(axis=(1, 2))
                x, y = x[~earlier], y[~earlier]
                links += np.bincount(x, copies[y], len(ids)).astype(np.int64)
                if left != right:
                    links += np.bincount(y, copies[x], len(ids)).astype(np.int64)
        met = (links > 0) | (label != np.arange(len(ids)))
        return pa.table({"row": ids[met], "n_links": links[met], "near": ids[label[met]]})

    members = placed.withColumn("shard", F.explode("shards"))
    pieces = members.groupBy("shard").agg(
        F.ceil(F.count(F.lit(1)) / PIECE).cast("int").alias("pieces"),
        F.max("crowded").alias("any")).where("any").drop("any")
    return members.join(F.broadcast(pieces), "shard").withColumn(
        "piece", F.pmod(F.xxhash64("row"), "pieces").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).select(
        "shard", F.least("piece", "other").alias("left"), F.greatest("piece", "other").alias("right"),
        "row", "copies", "embedding", "shards", "crowded", "piece").groupBy(
        "shard", "left", "right").applyInArrow(compare, LINKS)


def all_links(embeddings: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """``row, n_links, near`` as in ``graph_links``, from comparing all vectors."""
    return _compared(embeddings.withColumn("shards", F.array(F.lit(0).cast("long"))).withColumn(
        "crowded", F.lit(True)), least)


def graph_links(embeddings: DataFrame, least: float = MIN_COSINE,
                overlap: int = OVERLAP) -> DataFrame:
    """``row, n_links, near`` for distinct vectors of one length; a row may come several times.

    ``n_links`` adds up to the copies of all linked vectors, each counted once, whichever of
    the shards that two vectors share finds their link.  ``near`` joins all linked vectors.
    """
    sharded = stored(_shards(embeddings, overlap), "sharded-vectors")
    members = sharded.withColumn("shard", F.explode("shards"))
    usual = overlap * max(SHARD_VECTORS, sharded.count() / MAX_CENTRES)
    sizes = F.broadcast(stored(members.groupBy("shard").agg(
        (F.count(F.lit(1)) > LARGE * usual).alias("large")), "shard-sizes"))
    edges = members.join(sizes.where("NOT large"), "shard").select(
        "shard", "row", "embedding").groupBy("shard").applyInArrow(
        lambda group: _build(group, least), "row long, near long, crowded boolean")
    lists = edges.union(members.join(sizes.where("large"), "shard").select(
        "row", F.lit(None).cast("long"), F.lit(True))).groupBy("row").agg(
        F.collect_set("near").alias("edges"), F.max("crowded").alias("crowded"))
    placed = stored(sharded.join(lists, "row", "left").withColumn(
        "crowded", F.coalesce("crowded", F.lit(False))), "adjacency")

    def search(group: pa.Table) -> pa.Table:
        ids, n = group.column("row").to_numpy(), group.num_rows
        vectors = _matrix(group.column("embedding"))
        copies, crowded = (group.column(c).to_numpy() for c in ("copies", "crowded"))
        order = np.argsort(ids)
        edge_lists = group.column("edges").combine_chunks().fill_null([])
        to, sizes = edge_lists.flatten().to_numpy(), edge_lists.value_lengths().to_numpy()
        place = np.minimum(np.searchsorted(ids[order], to), n - 1)
        here = ids[order][place] == to
        owner = np.repeat(np.arange(n), sizes)[here]
        starts = np.r_[0, np.cumsum(np.bincount(owner, minlength=n))]
        to = order[place][here]
        queries = np.flatnonzero(~crowded)
        found = [(queries[:0], queries[:0])] + [
            _expand(vectors, starts, to, least, queries[k:k + BLOCK])
            for k in range(0, len(queries), BLOCK)]
        a, b = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        new = (a != b) & ~crowded[b]
        a, b = np.r_[a[new], b[new]], np.r_[b[new], a[new]]
        return pa.table({"row": ids[a], "n_links": copies[b], "near": ids[b]})

    # Vectors that are not crowded have few links, so these can be told apart one by one.
    searched = placed.withColumn("shard", F.explode("shards")).join(
        sizes.where("NOT large"), "shard").select(
        "shard", "row", "embedding", "edges", "copies", "crowded").groupBy("shard").applyInArrow(
        search, LINKS).distinct()
    return searched.union(_compared(placed.drop("edges"), least))


def audited_recall(embeddings: DataFrame, linked: DataFrame, least: float = MIN_COSINE) -> float:
    """Share of a sample's true links, by brute force, that ``linked`` has."""
    sample = embeddings.orderBy(F.xxhash64("row", F.lit(1))).limit(AUDITED).select(
        "row", "embedding").toArrow()
    if not sample.num_rows:
        return 1.0
    ids, queries = sample.column("row").to_numpy(), _matrix(sample.column("embedding"))

    def count(batches):
        for batch in batches:
            own, rows = _matrix(batch.column("embedding")), batch.column("row").to_numpy()
            total = np.zeros(len(ids), np.int64)
            for k in range(0, len(own), BLOCK):
                close = (own[k:k + BLOCK] @ queries.T >= least) & (
                    rows[k:k + BLOCK, None] != ids[None, :])
                total += batch.column("copies").to_numpy()[k:k + BLOCK] @ close
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], ["row", "true"])

    true = embeddings.mapInArrow(count, "row long, true long").groupBy("row").agg(
        F.sum("true").alias("true"))
    have = linked.groupBy("row").agg(F.sum("n_links").alias("n"))
    met, every = true.join(have, "row", "left").agg(
        F.sum(F.least("true", F.coalesce("n", F.lit(0)))), F.sum("true")).first()
    return met / every if every else 1.0


def near_duplicate_vectors(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """Every row's ``vec_id, n_links, component_id, kept``.

    Vectors link when their cosine is at least ``least``.  A null or zero vector, or one with a
    null or non-finite component, links with nothing; vectors of different lengths don't link.
    Rows that repeat a vector are searched for once and link with each other.
    """
    usable = F.col("embedding").isNotNull() & F.coalesce(F.forall("embedding", lambda x: (
        x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))), F.lit(False)) & F.exists(
        "embedding", lambda x: x != 0)
    rows = stored(vectors.select(
        "vec_id", F.col("embedding").cast("array<float>").alias("embedding")).withColumn(
        "id", F.monotonically_increasing_id()).withColumn("usable", F.coalesce(
            usable, F.lit(False))), "vectors")
    classes = stored(rows.where("usable").groupBy("embedding").agg(
        F.min("id").alias("row"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    links = None
    for (length,) in classes.select(F.size("embedding")).distinct().collect():
        own = classes.where(F.size("embedding") == length).select("row", "copies", "embedding")
        for more in (1, 2, 4, 8):
            found = stored(graph_links(own, least, more * OVERLAP), "links")
            if audited_recall(own, found, least) >= MIN_RECALL:
                break
        else:
            found = stored(all_links(own, least), "links")
        links = found if links is None else links.union(found)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    groups = connected_components(links.select(F.col("row").alias("a"), F.col("near").alias("b")))
    counted = links.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    placed = rows.join(classes, "embedding", "left").select(
        "vec_id", F.coalesce("row", "id").alias("row"), F.coalesce("copies", F.lit(1)).alias("copies")
    ).join(counted, "row", "left").join(groups, F.col("row") == F.col("node"), "left").select(
        "vec_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "row").alias("component"))
    names = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return placed.join(names, "component").select(
        "vec_id", "n_links", "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
