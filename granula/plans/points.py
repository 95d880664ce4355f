"""Jobs over the point table: validation, the distance join, DBSCAN and its reports.

The point table holds ``point_id bigint, value array<double>, genre string``.
A point is valid when its vector is non-null, 14 wide and all finite; rows
repeated under one id are copies and count once. Every job reads the table
from ``data_dir`` and returns a DataFrame; jobs that keep a result write it
under the session's output folder (see :mod:`granula.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granula.operators.state import materialize
from granula.operators import dbscan as db
from granula.operators import evaluate as ev
from granula.operators.dense import crowded_dbscan
from granula.operators.nearby import count_neighbors
from granula.operators.neighbors import (
    epsilon_join,
    neighbor_lists,
    pivot_rings,
    valid_points,
    validate_points,
)
from granula.operators.pivots import kth_distances
from granula.operators.tables import look_up
from granula.session import output_dir, progress_dir

TABLE = "feature_points"
#: Points of a catalog in which one region holds a large share of them.
CROWDED_TABLE = "crowded_points"
#: Radius within which two tracks are nearly identical.
SAME_TRACK = 0.05
ID, VEC, GENRE = "point_id", "value", "genre"
DIM = 14
EPS = 2.0
MIN_PTS = 20
#: The (eps, min_pts) settings compared by the parameter sweep.
SWEEP_SETTINGS = [(2.0, 20), (1.7, 10), (1.6, 10), (1.2, 5)]
SAMPLE_FRACTION = 0.5
SAMPLE_SEED = 123456


def read_points(spark: SparkSession, data_dir: str, table: str = TABLE) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def clean_points(spark: SparkSession, data_dir: str, keep=(GENRE,)) -> DataFrame:
    """The valid distinct points: ``point_id``, ``value`` and the ``keep`` columns."""
    return valid_points(read_points(spark, data_dir), id_col=ID, vec_col=VEC, dim=DIM, keep=keep)


def _cluster(spark: SparkSession, data_dir: str, eps: float = EPS, min_pts: int = MIN_PTS,
             mode: str = "symmetric", points: DataFrame | None = None,
             counts: DataFrame | None = None) -> db.DbscanResult:
    pts = points if points is not None else clean_points(spark, data_dir, keep=())
    return db.dbscan(pts, eps, min_pts, dim=DIM, id_col=ID, vec_col=VEC, mode=mode,
                     job_dir=progress_dir(spark, read_points(spark, data_dir), mode, eps, min_pts),
                     counts=counts)


def _labels(res: db.DbscanResult) -> DataFrame:
    return res.labels.withColumnRenamed("id", ID)


# --- validation and pairs -----------------------------------------------------

def point_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every point id (ok, null_vector, wrong_width, null_element, non_finite)
    with its width and copies; ids not ok are written to the quarantine table."""
    checked = validate_points(read_points(spark, data_dir), id_col=ID, vec_col=VEC, dim=DIM)
    checked = materialize(checked)
    checked.where(F.col("status") != "ok").write.mode("overwrite").parquet(
        output_dir(spark, "point_quarantine"))
    return checked


def point_pairs_within_eps(spark: SparkSession, data_dir: str, eps: float = EPS) -> DataFrame:
    """Every unordered pair of valid points strictly closer than eps: src < dst, distance."""
    pts = clean_points(spark, data_dir, keep=())
    return epsilon_join(pts, eps, dim=DIM, id_col=ID, vec_col=VEC)


def point_pairs_tiled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of nearly identical tracks in the crowded catalog: src < dst, distance."""
    pts = valid_points(read_points(spark, data_dir, CROWDED_TABLE), id_col=ID, vec_col=VEC, dim=DIM, keep=())
    return epsilon_join(pts, SAME_TRACK, dim=DIM, id_col=ID, vec_col=VEC)


def eps_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs within each swept radius, the point count and the largest degree.

    One pass over the points counts the neighbours within every radius.
    """
    radii = sorted({e for e, _ in SWEEP_SETTINGS}, reverse=True)
    pts = materialize(clean_points(spark, data_dir, keep=()))
    deg = count_neighbors(pts.select(F.col(ID).alias("id"), F.col(VEC).alias("features")), radii, dim=DIM)
    tot = deg.agg(F.count(F.lit(1)).alias("n"),
                  *[F.sum(f"n_{i}").alias(f"s{i}") for i in range(len(radii))],
                  *[F.max(f"n_{i}").alias(f"m{i}") for i in range(len(radii))])
    rows = F.explode(F.array(*[
        F.struct(F.lit(e).alias("eps"), F.col("n").cast("long").alias("n_points"),
                 (F.coalesce(F.col(f"s{i}"), F.lit(0)) / 2).cast("long").alias("n_pairs"),
                 F.coalesce(F.col(f"m{i}"), F.lit(0)).cast("long").alias("max_degree"))
        for i, e in enumerate(radii)
    ])).alias("r")
    return tot.select(rows).select("r.*")


def point_k_distance(spark: SparkSession, data_dir: str, min_pts: int = MIN_PTS) -> DataFrame:
    """Distance of every point to its ``min_pts - 1``-th nearest other point: the radius from which on it is a core point.

    Sorted, it is the curve from which to choose the radius of a clustering.
    """
    found = kth_distances(clean_points(spark, data_dir, keep=()), min_pts - 1, dim=DIM, id_col=ID, vec_col=VEC)
    return found.select(F.col("id").alias(ID), "k_distance")


def point_neighbor_lists(spark: SparkSession, data_dir: str, eps: float = EPS) -> DataFrame:
    """For each point with neighbours: the ascending neighbour ids and their number."""
    pairs = epsilon_join(clean_points(spark, data_dir, keep=()), eps, dim=DIM, id_col=ID, vec_col=VEC)
    return neighbor_lists(pairs).select(F.col("id").alias(ID), "neighbors",
                                        F.col("n_neighbors").cast("long"))


def point_core_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour counts and core flags under both neighbourhoods, every valid point."""
    pts = clean_points(spark, data_dir, keep=())
    counts = db.neighbor_flags(pts, EPS, dim=DIM, id_col=ID, vec_col=VEC)
    return counts.select(
        F.col("id").alias(ID), "n_neighbors",
        db.core_flag(F.col("n_neighbors"), F.col("n_forward"), MIN_PTS, "symmetric").alias("is_core"),
        "n_forward",
        db.core_flag(F.col("n_neighbors"), F.col("n_forward"), MIN_PTS, "forward").alias(
            "is_core_forward"))


def point_pivot_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance to the smallest-id valid point and the ring of width eps."""
    pts = clean_points(spark, data_dir, keep=())
    return pivot_rings(pts, EPS, id_col=ID, vec_col=VEC, dim=DIM)


def point_sample(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                 seed: int = SAMPLE_SEED) -> DataFrame:
    """Seeded sample of the valid points, decided per point id, repeatable under any partitioning."""
    return ev.keyed_sample(clean_points(spark, data_dir), ID, fraction, seed)


# --- clustering -----------------------------------------------------------------

def dbscan_points(spark: SparkSession, data_dir: str, mode: str = "symmetric") -> DataFrame:
    """DBSCAN (eps 2, min_pts 20) of the valid points: cluster, is_core, role.

    Invalid vectors are written to the quarantine table with their status,
    and the labelled points to the ``labelled_points`` table.
    """
    raw = read_points(spark, data_dir)
    checked = validate_points(raw, id_col=ID, vec_col=VEC, dim=DIM)
    checked.where(F.col("status") != "ok").write.mode("overwrite").parquet(
        output_dir(spark, "point_quarantine"))
    pts = clean_points(spark, data_dir)
    res = _cluster(spark, data_dir, mode=mode, points=pts.select(ID, VEC))
    table = "labelled_points" if mode == "symmetric" else "labelled_points_forward"
    _write_labelled(spark, pts, res.labels, table)
    return _labels(res).select(ID, "cluster", "is_core", "role")


def song_dense_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the crowded catalog with their points, core and border points, and one row for the noise (-1).

    Places where very many tracks sound alike count as one vertex, so their pairs are never measured. Invalid vectors are
    written to ``crowded_quarantine`` with their status, the labelled points to ``crowded_labelled_points``.
    """
    raw = read_points(spark, data_dir, CROWDED_TABLE)
    validate_points(raw, id_col=ID, vec_col=VEC, dim=DIM).where("status != 'ok'").write.mode("overwrite").parquet(
        output_dir(spark, "crowded_quarantine"))
    pts = materialize(valid_points(raw, id_col=ID, vec_col=VEC, dim=DIM, keep=(GENRE,)), "crowded_points")
    labels = materialize(crowded_dbscan(pts, EPS, MIN_PTS, dim=DIM, id_col=ID, vec_col=VEC), "crowded_labels")
    _write_labelled(spark, pts, labels, "crowded_labelled_points")
    count = lambda role: F.count_if(F.col("role") == role).alias(f"n_{role}")
    return labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_points"), count("core"), count("border"))


def dbscan_points_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """DBSCAN with forward-only neighbour counting (a point counts larger ids only)."""
    return dbscan_points(spark, data_dir, mode="forward")


def _write_labelled(spark: SparkSession, pts: DataFrame, labels: DataFrame, table: str) -> DataFrame:
    out = db.attach_clusters(pts, labels, id_col=ID).select(ID, VEC, GENRE, "cluster", "is_core")
    path = output_dir(spark, table)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid point with its vector, genre, cluster (-1 for noise) and core flag,
    written to the result table, replacing an earlier run's."""
    pts = clean_points(spark, data_dir)
    res = _cluster(spark, data_dir, points=pts.select(ID, VEC))
    return _write_labelled(spark, pts, res.labels, "labelled_points")


def core_point_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the core points: component (smallest member) and its size."""
    res = _cluster(spark, data_dir)
    size = F.count("id")
    sizes = materialize(res.components.groupBy("component").agg(size.alias("component_size"), size.alias("times")), "component_sizes")
    return look_up(res.components, sizes, ["component"], "times").select(F.col("id").alias(ID), "component", "component_size")


def _both_modes(spark: SparkSession, data_dir: str, pts: DataFrame) -> dict[str, db.DbscanResult]:
    """The symmetric and the forward clustering of ``pts``, from one neighbour count pass."""
    counts = materialize(db.neighbor_flags(pts, EPS, dim=DIM, id_col=ID, vec_col=VEC))
    return {mode: _cluster(spark, data_dir, mode=mode, points=pts, counts=counts)
            for mode in db.MODES}


def point_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core, border and noise counts under the symmetric and forward neighbourhoods."""
    pts = materialize(clean_points(spark, data_dir, keep=()))
    parts = [db.point_roles(res.labels, mode) for mode, res in _both_modes(spark, data_dir, pts).items()]
    return parts[0].unionByName(parts[1])


def clustering_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the clusters match the known genres, and the forward-only clusters the usual ones.

    Noise counts as one more cluster; points of unknown genre are left out of the comparisons with genres.
    """
    pts = materialize(clean_points(spark, data_dir))
    labels = pts.select(ID, GENRE)
    for mode, res in _both_modes(spark, data_dir, pts.select(ID, VEC)).items():
        labels = labels.join(_labels(res).select(ID, F.col("cluster").alias(mode)), ID)
    labels = materialize(labels)
    known = labels.where(F.col(GENRE).isNotNull())
    parts = [ev.agreement(rows, a, b).select(F.lit(a).alias("labels_a"), F.lit(b).alias("labels_b"), "*")
             for rows, a, b in ((known, "symmetric", GENRE), (known, "forward", GENRE),
                                (labels, "symmetric", "forward"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def point_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The noise points with their vectors and genre."""
    pts = clean_points(spark, data_dir)
    res = _cluster(spark, data_dir, points=pts.select(ID, VEC))
    return db.outliers(pts, _labels(res).withColumnRenamed(ID, "id"), id_col=ID).select(ID, VEC, GENRE)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per cluster, with core and border counts; noise left out."""
    return db.cluster_sizes(_cluster(spark, data_dir).labels)


def border_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per border point: the clusters its core neighbours belong to and the one it joins."""
    res = _cluster(spark, data_dir)
    return res.border_candidates().select(F.col("id").alias(ID), "candidates", "n_candidates",
                                          "cluster")


def cluster_genre_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and within-cluster shares of each (cluster, genre); noise is cluster -1."""
    pts = clean_points(spark, data_dir)
    res = _cluster(spark, data_dir, points=pts.select(ID, VEC))
    joined = pts.select(ID, GENRE).join(_labels(res).select(ID, "cluster"), ID)
    return ev.crosstab(joined, "cluster", GENRE).select("cluster", GENRE, "n_points", "share")


def cluster_2d_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two coordinates with cluster, role and genre, for side-by-side scatter plots."""
    pts = clean_points(spark, data_dir)
    res = _cluster(spark, data_dir, points=pts.select(ID, VEC))
    return pts.join(_labels(res), ID).select(ID, F.col(VEC)[0].alias("x"), F.col(VEC)[1].alias("y"),
                                             "cluster", "role", GENRE)


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, centroid, mean and largest distance to the centroid of each cluster, noise included."""
    pts = clean_points(spark, data_dir, keep=())
    res = _cluster(spark, data_dir, points=pts)
    lab = pts.join(_labels(res).select(ID, "cluster"), ID)
    prof = ev.cluster_profile(lab, label_col="cluster", vec_col=VEC, dim=DIM)
    return prof.select("cluster", F.col("n_points").cast("long"), "centroid", "scatter",
                       "max_distance")


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters, roles and the largest cluster for each swept (eps, min_pts).

    All settings share their distance joins.
    """
    found = db.dbscan_sweep(clean_points(spark, data_dir, keep=()), SWEEP_SETTINGS, dim=DIM, id_col=ID, vec_col=VEC)
    parts = [db.clustering_summary(res.labels).select(
        F.lit(eps).alias("eps"), F.lit(min_pts).alias("min_pts"), "n_clusters", "n_core", "n_border", "n_noise", "largest_cluster")
        for (eps, min_pts), res in zip(SWEEP_SETTINGS, found, strict=True)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- scores --------------------------------------------------------------------------

def _score_rows(lab: DataFrame, label_col: str) -> DataFrame:
    s = ev.scores(lab, label_col=label_col, vec_col=VEC, id_col=ID, dim=DIM)
    ch = s["calinski_harabasz"].select("n_points", F.col("n_labels").alias("n_clusters"),
                                       F.col("score").alias("calinski_harabasz"))
    dbs = s["davies_bouldin"].select(F.col("score").alias("davies_bouldin"))
    sil = s["silhouette"].select(F.col("score").alias("silhouette"))
    # Three single-row frames side by side.
    k = F.lit(1)
    return (ch.withColumn("_k", k).join(dbs.withColumn("_k", k), "_k")
            .join(sil.withColumn("_k", k), "_k").drop("_k"))


def _clustering_scores(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    pts = materialize(clean_points(spark, data_dir, keep=()))
    res = _cluster(spark, data_dir, mode=mode, points=pts)
    lab = materialize(pts.join(_labels(res).select(ID, "cluster"), ID))
    with_noise = _score_rows(lab, "cluster").select(F.lit(True).alias("include_noise"), "*")
    without = _score_rows(lab.where(F.col("cluster") != db.NOISE), "cluster").select(
        F.lit(False).alias("include_noise"), "*")
    return with_noise.unionByName(without)


def dbscan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calinski-Harabasz, Davies-Bouldin and silhouette of the symmetric clustering,
    with noise as a cluster and without it."""
    return _clustering_scores(spark, data_dir, "symmetric")


def dbscan_forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same scores for the forward-only clustering."""
    return _clustering_scores(spark, data_dir, "forward")


def _genre_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_points(spark, data_dir).where(F.col(GENRE).isNotNull())


def label_calinski_harabasz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calinski-Harabasz score of the points grouped by known genre."""
    return ev.calinski_harabasz(_genre_labelled(spark, data_dir), label_col=GENRE, vec_col=VEC,
                                dim=DIM)


def label_davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Davies-Bouldin score of the points grouped by known genre."""
    return ev.davies_bouldin(_genre_labelled(spark, data_dir), label_col=GENRE, vec_col=VEC, dim=DIM)


def label_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean Euclidean silhouette of the points grouped by known genre."""
    return ev.silhouette(_genre_labelled(spark, data_dir), id_col=ID, label_col=GENRE, vec_col=VEC)


def label_silhouette_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette by genre from a keyed sample of up to 20,000 points scored against all."""
    return ev.silhouette_sampled(_genre_labelled(spark, data_dir), id_col=ID, label_col=GENRE,
                                 vec_col=VEC, max_sample=20_000, seed=SAMPLE_SEED)


def point_silhouette_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-point silhouette of the clustering, noise counted as one more cluster."""
    pts = materialize(clean_points(spark, data_dir, keep=()))
    res = _cluster(spark, data_dir, points=pts)
    lab = pts.join(_labels(res).select(ID, "cluster"), ID)
    vals = ev.silhouette_values(lab, id_col=ID, label_col="cluster", vec_col=VEC)
    return vals.select(F.col("id").alias(ID), F.col("label").alias("cluster"), "a", "b", "nearest",
                       "silhouette")


# --- reference SQL (DuckDB dialect) over the feature_points table ----------------------

_VALID_SQL = " AND ".join(["value IS NOT NULL", "len(value) = 14"]
                          + [f"isfinite(value[{i}])" for i in range(1, 15)])
_DIST_SQL = "sqrt(" + " + ".join(f"(a.value[{i}] - b.value[{i}]) * (a.value[{i}] - b.value[{i}])"
                                 for i in range(1, 15)) + ")"

#: Every unordered pair of valid distinct points strictly closer than 2.
PAIRS_WITHIN_EPS_SQL = f"""
WITH p AS (SELECT DISTINCT point_id, value FROM feature_points WHERE {_VALID_SQL})
SELECT a.point_id AS src, b.point_id AS dst, {_DIST_SQL} AS distance
FROM p AS a JOIN p AS b ON a.point_id < b.point_id
WHERE {_DIST_SQL} < 2.0
"""

#: Neighbour counts and core flags under both neighbourhoods (eps 2, min_pts 20).
CORE_FLAGS_SQL = f"""
WITH p AS (SELECT DISTINCT point_id, value FROM feature_points WHERE {_VALID_SQL}),
e AS (SELECT a.point_id AS src, b.point_id AS dst FROM p AS a JOIN p AS b ON a.point_id < b.point_id
      WHERE {_DIST_SQL} < 2.0),
ends AS (SELECT src AS id, 1 AS fwd FROM e UNION ALL SELECT dst, 0 FROM e),
c AS (SELECT id, count(*) AS n, sum(fwd) AS f FROM ends GROUP BY id)
SELECT p.point_id, coalesce(c.n, 0) AS n_neighbors, coalesce(c.n, 0) + 1 >= 20 AS is_core,
       CAST(coalesce(c.f, 0) AS BIGINT) AS n_forward,
       coalesce(c.f, 0) >= 1 AND coalesce(c.f, 0) + 1 >= 20 AS is_core_forward
FROM p LEFT JOIN c ON c.id = p.point_id
"""

#: Validation status, width and copies of every point id.
POINT_VALIDATION_SQL = """
WITH g AS (SELECT point_id, any_value(value) AS value, count(*) AS copies FROM feature_points GROUP BY point_id)
SELECT point_id, CAST(len(value) AS INTEGER) AS width,
       CASE WHEN value IS NULL THEN 'null_vector'
            WHEN len(value) <> 14 THEN 'wrong_width'
            WHEN list_count(value) < len(value) THEN 'null_element'
            WHEN NOT isfinite(list_sum(value)) OR list_sum(value) IS NULL THEN 'non_finite'
            ELSE 'ok' END AS status,
       copies
FROM g
"""
