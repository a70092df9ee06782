"""k-means on two coordinates, refined until assignments are stable.

Seeds come from MLlib's k-means|| (distributed); Lloyd rounds then run as
DataFrame jobs: each point picks the nearest of the k centroids (held as
literals in the expression: k is a small parameter, so the centroids are a
proven-small broadcast), and one combinable aggregation gives the new means.
The loop ends when the means stop moving, so on return every centroid is the
mean of its points and every point is nearest to its own centroid. An empty
cluster is re-seeded at the point farthest from its centroid.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 300
TOLERANCE = 1e-12


def _sq_dist(x: str, y: str, cx: float, cy: float) -> Column:
    return (F.col(x) - F.lit(cx)) ** 2 + (F.col(y) - F.lit(cy)) ** 2


def nearest_centroid(x: str, y: str, centroids: list[tuple[float, float]]) -> Column:
    """Index of the nearest centroid (the first one on ties)."""
    dists = [_sq_dist(x, y, cx, cy) for cx, cy in centroids]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = None
    for i, d in enumerate(dists):
        expr = F.when(d == best, F.lit(i)) if expr is None else expr.when(d == best, F.lit(i))
    return expr


def _seeds(points: DataFrame, x: str, y: str, k: int, seed: int) -> list[tuple[float, float]]:
    vec = VectorAssembler(inputCols=[x, y], outputCol="_v").transform(points.select(x, y))
    model = KMeans(k=k, seed=seed, featuresCol="_v", initMode="k-means||").fit(vec)
    return [(float(c[0]), float(c[1])) for c in model.clusterCenters()]


def kmeans(points: DataFrame, x: str, y: str, k: int, seed: int = 1, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``points`` with ``cluster`` (0..k'-1) and the centroid coordinates
    ``centroid_<x>``, ``centroid_<y>``; k' = min(k, distinct locations)."""
    locations = points.select(x, y).distinct().count()
    k = max(1, min(k, locations))
    centroids = _seeds(points, x, y, k, seed)
    while len(centroids) < k:  # k-means|| may return fewer centres on tiny inputs
        centroids.append(centroids[-1])
    for _ in range(max_rounds):
        assigned = points.withColumn("cluster", nearest_centroid(x, y, centroids))
        stats = {
            r["cluster"]: (r["mx"], r["my"])
            for r in assigned.groupBy("cluster").agg(F.avg(x).alias("mx"), F.avg(y).alias("my")).collect()
        }
        new = []
        for i, c in enumerate(centroids):
            if i in stats:
                new.append(stats[i])
            else:
                new.append(_farthest(assigned, x, y, centroids, exclude=new))
        moved = max(abs(a - c) + abs(b - d) for (a, b), (c, d) in zip(new, centroids))
        centroids = new
        if moved <= TOLERANCE:
            break
    else:
        raise RuntimeError(f"clusters did not settle in {max_rounds} rounds")
    final = points.withColumn("cluster", nearest_centroid(x, y, centroids))
    means = final.groupBy("cluster").agg(
        F.avg(x).alias(f"centroid_{x}"), F.avg(y).alias(f"centroid_{y}")
    )
    return final.join(F.broadcast(means), "cluster").select(
        *points.columns, F.col("cluster").cast("int"), f"centroid_{x}", f"centroid_{y}"
    )


def _farthest(assigned: DataFrame, x: str, y: str, centroids, exclude) -> tuple[float, float]:
    """The point farthest from its own centroid, as a new seed."""
    own = F.lit(0.0)
    for i, (cx, cy) in enumerate(centroids):
        own = F.when(F.col("cluster") == i, _sq_dist(x, y, cx, cy)).otherwise(own)
    taken = {tuple(c) for c in exclude}
    rows = assigned.withColumn("_d", own).orderBy(F.desc("_d")).select(x, y).limit(len(taken) + 1).collect()
    for r in rows:
        if (r[x], r[y]) not in taken:
            return (r[x], r[y])
    return (rows[0][x], rows[0][y])
