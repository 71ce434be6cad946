"""Near-duplicate vectors by navigable small-world graphs.

Vectors of one label are dealt into shards of bounded size, and each shard
gets its own hierarchical graph.  Every vector is looked up in every shard of
its label.  A sample of the lookups is audited against all vectors of the
shard, and beams are widened until the audit passes; where even wide beams miss
some, all vectors are compared.  Links are verified in double precision and
joined to components.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from heapq import heappop, heappush, heappushpop

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.llm.steps import components, saved

SHARD_SIZE = 8192
AUDITED = 64
RECALL = 0.98
# Wider beams take longer than comparing all vectors of a shard.
BEAMS = (16, 32, 64)


class Graph:
    """A hierarchical navigable small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, degree: int = 12, beam: int = 48):
        self.vectors, self.degree = vectors, degree
        draws = np.random.default_rng(len(vectors)).random(len(vectors))
        self.levels = (-np.log(1 - draws) / np.log(degree)).astype(int)
        # links[level][node] holds the node's neighbours; level 0 has twice the degree.
        self.links: list[dict[int, np.ndarray]] = [{} for _ in range(self.levels.max(initial=0) + 1)]
        self.entry = 0
        for node in range(len(vectors)):
            self._insert(node, beam)

    def _insert(self, node: int, beam: int) -> None:
        query, top = self.vectors[node], self.levels[node]
        if node:
            start, highest = [self.entry], self.levels[self.entry]
            for level in range(highest, -1, -1):
                found = self.search_level(query, start, beam if level <= top else 1, level)
                start = [i for _, i in found]
                if level <= top:
                    near = self._spread(query, np.array(start), self.degree)
                    self.links[level][node] = near
                    for other in near:
                        self._tie(int(other), node, level)
        for level in range(top + 1):
            self.links[level].setdefault(node, np.zeros(0, np.int64))
        if top > self.levels[self.entry] or not node:
            self.entry = node

    def _tie(self, node: int, other: int, level: int) -> None:
        ends = np.append(self.links[level][node], other)
        most = self.degree * (1 if level else 2)
        self.links[level][node] = ends if len(ends) <= most else self._spread(self.vectors[node], ends, most)

    def _spread(self, query: np.ndarray, nodes: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` near nodes, preferring those nearer to ``query`` than to a chosen one."""
        near = self.vectors[nodes] @ query
        order = np.argsort(-near)
        nodes, near = nodes[order], near[order]
        between = self.vectors[nodes] @ self.vectors[nodes].T
        closest = np.full(len(nodes), -2.0)
        chosen, spare = [], []
        for i in range(len(nodes)):
            if len(chosen) == most:
                break
            if near[i] > closest[i]:
                chosen.append(i)
                np.maximum(closest, between[i], out=closest)
            else:
                spare.append(i)
        return nodes[chosen + spare[:most - len(chosen)]]

    def search_level(self, query: np.ndarray, start: list[int], beam: int, level: int) -> list[tuple[float, int]]:
        """The ``beam`` best ``(cosine, node)`` met on a best-first walk, best first."""
        links, vectors, seen = self.links[level], self.vectors, set(start)
        near = (vectors[start] @ query).tolist()
        todo = sorted((-s, i) for s, i in zip(near, start))
        best = sorted(zip(near, start))[-beam:]
        while todo:
            score, node = heappop(todo)
            if len(best) >= beam and -score < best[0][0]:
                break
            fresh = [i for i in links[node].tolist() if i not in seen]
            if not fresh:
                continue
            seen.update(fresh)
            for s, i in zip((vectors[fresh] @ query).tolist(), fresh):
                if len(best) < beam:
                    heappush(best, (s, i))
                elif s > best[0][0]:
                    heappushpop(best, (s, i))
                else:
                    continue
                heappush(todo, (-s, i))
        return sorted(best, reverse=True)

    def within(self, query: np.ndarray, cosine: float, beam: int) -> np.ndarray:
        """Nodes found with at least ``cosine``: a beam search, then a walk among the hits."""
        start = [self.entry]
        for level in range(self.levels[self.entry], 0, -1):
            start = [self.search_level(query, start, 1, level)[0][1]]
        hits = np.array([i for s, i in self.search_level(query, start, beam, 0) if s >= cosine], np.int64)
        edge, seen = hits, np.zeros(len(self.vectors), bool)
        seen[hits] = True
        while len(edge):
            around = np.unique(np.concatenate([self.links[0][i] for i in edge.tolist()]))
            around = around[~seen[around]]
            edge = around[self.vectors[around] @ query >= cosine]
            seen[edge] = True
        return np.flatnonzero(seen)


def links_found(queries: np.ndarray, graph: Graph, cosine: float, same: bool = False) -> np.ndarray:
    """Matrix of links from ``queries`` to the graph's vectors, with beams as wide as audits ask.

    Each audited query must find its links or, if it has none, its nearest
    vector.  With ``same`` the queries are the graph's vectors, and their
    matches with themselves do not count.
    """
    audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    near = queries[audited] @ graph.vectors.T
    if same:
        near[np.arange(len(audited)), audited] = -2
    least = np.minimum(cosine, near.max(1) - 1e-5)
    truth = near >= least[:, None]
    for beam in BEAMS:
        recalls = [truth[row, graph.within(queries[i], least[row], beam)].sum() / truth[row].sum()
                   for row, i in enumerate(audited)]
        if np.mean(recalls) >= RECALL:
            break
    else:
        return np.concatenate([queries[i:i + 512] @ graph.vectors.T >= cosine for i in range(0, len(queries), 512)])
    found = np.zeros((len(queries), len(graph.vectors)), bool)
    for i, query in enumerate(queries):
        found[i, graph.within(query, cosine, beam)] = True
    return found


def unit_vectors(rows: pd.Series) -> np.ndarray:
    vectors = np.stack(rows.to_list()).astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, shard_size: int = SHARD_SIZE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors (vec_id, embedding, label)``.

    Only vectors with equal labels are compared.  Those with a null label, and
    vectors that are null, empty, zero or hold null or non-finite components,
    link with nothing; nor do vectors of different lengths.  Equal vectors are
    indexed once and counted by their number.  Other columns are ignored.
    """
    def build(frame: pd.DataFrame) -> pd.DataFrame:
        units = unit_vectors(frame["embedding"])
        graph = pickle.dumps((units, Graph(units.astype(np.float32)).__dict__))
        return pd.DataFrame({"team": [frame["team"].iloc[0]], "shard": [frame["shard"].iloc[0]], "graph": [graph],
                             "ids": [frame["first"].to_numpy()], "copies": [frame["copies"].to_numpy()]})

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                sides = []
                for data in (row.graph, row.other_graph):
                    units, parts = pickle.loads(data)
                    graph = Graph.__new__(Graph)
                    graph.__dict__.update(parts)
                    sides.append((units, graph))
                (a, first), (b, second) = sides
                slack = cosine - 1e-5       # of single precision
                found = links_found(a.astype(np.float32), second, slack, row.same)
                found |= found.T if row.same else links_found(b.astype(np.float32), first, slack).T
                for i in range(len(a)):
                    hits = np.flatnonzero(found[i])
                    found[i, hits] = (b[hits] * a[i]).sum(1) >= cosine
                if row.same:
                    np.fill_diagonal(found, False)
                yield linked_nodes(found, row)

    def linked_nodes(found: np.ndarray, row: tuple) -> pd.DataFrame:
        """Each node's number of links, and the smallest node it reaches within ``found``."""
        ids, others = np.asarray(row.ids), np.asarray(row.other_ids)
        low, other_low = ids.copy(), others.copy()
        far = np.iinfo(np.int64).max
        while True:
            before = low.copy(), other_low.copy()
            for i in np.flatnonzero(found.any(1)):
                low[i] = min(low[i], other_low[found[i]].min(initial=far))
                other_low[found[i]] = np.minimum(other_low[found[i]], low[i])
            if row.same:
                low = other_low = np.minimum(low, other_low)
            if (low == before[0]).all() and (other_low == before[1]).all():
                break
        out = pd.DataFrame({"a": ids, "b": low, "links": found @ np.asarray(row.other_copies, np.float64)})
        if not row.same:
            out = pd.concat([out, pd.DataFrame({"a": others, "b": other_low,
                                                "links": found.T @ np.asarray(row.copies, np.float64)})])
        return out.astype("int64")

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    rows = saved(vectors.select("vec_id", "embedding", F.col("label").cast("string").alias("label"),
                                usable.alias("usable")), "vectors")
    same = ["label", "embedding"]
    distinct = saved(rows.where("usable").groupBy(*same)
                     .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                     .withColumn("team", F.concat_ws(":", F.size("embedding"), "label")), "distinct_vectors")
    shards = distinct.groupBy("team").agg(F.ceil(F.count(F.lit(1)) / shard_size).alias("shards"))
    graphs = saved(distinct.join(shards, "team")
                   .withColumn("shard", F.pmod(F.xxhash64("first"), F.col("shards")).cast("int"))
                   .groupBy("team", "shard")
                   .applyInPandas(build, "team string, shard int, graph binary, ids array<long>, copies array<long>"),
                   "vector_graphs")
    others = graphs.select("team", *[F.col(c).alias(f"other_{c}") for c in ("shard", "graph", "ids", "copies")])
    pairs = (graphs.join(others, "team").where("shard <= other_shard")
             .withColumn("same", F.col("shard") == F.col("other_shard")).repartition("team", "shard", "other_shard"))
    found = saved(pairs.mapInPandas(search, "a long, b long, links long"), "vector_links")
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    groups = components(found.select("a", "b"), "vector_components")
    named = (distinct.join(links, distinct["first"] == links["a"], "left")
             .join(groups, distinct["first"] == groups["node"], "left")
             .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    joined = rows.where("usable").join(named, same).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return joined.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
