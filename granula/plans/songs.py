"""Jobs over the song table: ingest, cleaning, profiling, features and clustering.

The song table arrives as text: 23 string columns, as a header CSV read
without type inference yields them. The clean table keeps rows whose
playlist genre is exactly one of the six listed genres, parses the 13
measures to double (bad text becomes null) and gives each row an id. The
feature build keeps clean rows with 13 finite measures and a release year,
one-hot encodes the genre, standardises the 20 dimensions and projects them
onto 14 principal components. Jobs that keep results write them under the
session's output folder (see :mod:`granula.session`).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granula.functions.text import extract_year, is_finite, parse_double
from granula.operators import dbscan as db
from granula.operators import evaluate as ev
from granula.operators import features as fe
from granula.operators import profile as pr
from granula.operators.pivots import nearest_within
from granula.operators.state import materialize
from granula.operators.tables import add_row_id, cast_columns, column_kinds, distinct_rows, head
from granula.session import output_dir

TABLE = "songs"
SUBGENRES = "subgenres"
#: The 23 columns of the raw song table, in table order.
SONG_COLUMNS = [
    "track_id", "track_name", "track_artist", "track_popularity", "track_album_id",
    "track_album_name", "track_album_release_date", "playlist_name", "playlist_id",
    "playlist_genre", "playlist_subgenre", "danceability", "energy", "key", "loudness", "mode",
    "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo", "duration_ms",
]
#: The 13 measures, in feature order.
MEASURES = [
    "track_popularity", "danceability", "energy", "key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo", "duration_ms",
]
#: The playlist genres a clean row may carry; anything else marks a corrupt row.
GENRES = ["pop", "rock", "rap", "edm", "r&b", "latin"]
#: Identifier and name columns dropped by the ingest.
ID_NAME_COLUMNS = ["track_id", "track_name", "track_artist", "track_album_id", "track_album_name",
                   "playlist_name", "playlist_id"]
#: Columns whose cardinality the profile reports.
KEY_COLUMNS = ["track_id", "track_album_id", "track_artist", "track_album_name", "playlist_id",
               "playlist_name"]
CLEAN_COLUMNS = ["id", *MEASURES, "playlist_genre", "playlist_subgenre", "track_album_release_date"]
SONG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SONG_COLUMNS])
N_COMPONENTS = 14
EPS = 2.0
MIN_PTS = 20
#: Release year from which a song counts as new.
NEW_SINCE = 2020
SAMPLE_FRACTION = 0.5
SAMPLE_SEED = 123456
PCA_TARGET = 0.8


def read_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw song rows with a declared all-text schema."""
    return spark.read.schema(SONG_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{TABLE}.parquet")


def read_subgenres(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{SUBGENRES}.parquet")


def genre_listed() -> F.Column:
    return F.col("playlist_genre").isin(GENRES)


def songs_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with a unique id, written once so every later step sees the same ids."""
    return materialize(add_row_id(read_songs(spark, data_dir)), "songs_with_ids")


def clean_from(rows: DataFrame) -> DataFrame:
    """Clean typed rows from raw rows with ids: listed genres only, measures parsed."""
    kept = rows.where(genre_listed())
    return kept.select("id", *[parse_double(c).alias(c) for c in MEASURES],
                       "playlist_genre", "playlist_subgenre", "track_album_release_date")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean typed rows, written once: the measures are parsed once, and no names are copied."""
    return materialize(clean_from(add_row_id(read_songs(spark, data_dir))), "clean_songs")


# --- reading, casting, cleaning --------------------------------------------------

def song_cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its 13 measures parsed to double; other columns unchanged."""
    return cast_columns(read_songs(spark, data_dir), MEASURES)


def song_genre_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose playlist genre is exactly one of the six genres, all text."""
    return read_songs(spark, data_dir).where(genre_listed())


def song_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row, repeats included, with a unique non-negative id."""
    return songs_with_ids(spark, data_dir)


def song_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct raw row, with its number of copies."""
    return distinct_rows(read_songs(spark, data_dir), "copies")


def song_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year of every raw row from the first four characters of its date."""
    return read_songs(spark, data_dir).select(
        "track_id", "track_album_id", "track_album_release_date",
        extract_year("track_album_release_date").alias("release_year"))


def song_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean typed table every song job reads.

    Writes the clean table, the label side table ``(id, playlist_genre,
    playlist_subgenre)`` and the distinct genres before and after the filter.
    """
    rows = songs_with_ids(spark, data_dir)
    clean = materialize(clean_from(rows), "clean_songs")
    clean.write.mode("overwrite").parquet(output_dir(spark, "clean_songs"))
    clean.select("id", "playlist_genre", "playlist_subgenre").write.mode("overwrite").parquet(
        output_dir(spark, "song_labels"))
    genre_report(rows, clean).write.mode("overwrite").parquet(output_dir(spark, "genre_report"))
    return clean.select(*CLEAN_COLUMNS)


def genre_report(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Distinct genre values with row counts, before ('raw') and after ('clean') the filter."""
    before = pr.distinct_values(raw, "playlist_genre").select(F.lit("raw").alias("stage"), "*")
    after = pr.distinct_values(clean, "playlist_genre").select(F.lit("clean").alias("stage"), "*")
    return before.unionByName(after)


def song_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows the feature build can't use, with the first reason and the offending column.

    Writes the rejects to a quarantine table and the count per reason. The
    measures are parsed once, in one projection, and the checks read those columns.
    """
    raw = read_songs(spark, data_dir)
    parsed = raw.select("track_id", "playlist_id", "playlist_genre", "track_album_release_date",
                        *[F.col(c).alias(f"raw_{c}") for c in MEASURES],
                        *[parse_double(c).alias(f"x_{c}") for c in MEASURES],
                        extract_year("track_album_release_date").alias("_year"))
    unparsed = " ".join(f"WHEN x_{c} IS NULL THEN '{c}'" for c in MEASURES)
    not_finite = " ".join(f"WHEN isnan(x_{c}) OR abs(x_{c}) = double('Infinity') THEN '{c}'"
                          for c in MEASURES)
    listed = ", ".join(f"'{g}'" for g in GENRES)
    checked = parsed.selectExpr(
        "track_id", "playlist_id", "playlist_genre", "track_album_release_date",
        *[f"raw_{c}" for c in MEASURES],
        f"CASE WHEN playlist_genre IS NULL OR playlist_genre NOT IN ({listed}) THEN 'genre_not_listed' "
        f"WHEN (CASE {unparsed} END) IS NOT NULL THEN 'measure_unparsed' "
        f"WHEN (CASE {not_finite} END) IS NOT NULL THEN 'measure_not_finite' "
        f"WHEN _year IS NULL THEN 'year_missing' END AS reason",
        f"CASE {unparsed} END AS _unparsed", f"CASE {not_finite} END AS _not_finite")
    raw_of = " ".join(f"WHEN '{c}' THEN raw_{c}" for c in MEASURES)
    rejects = checked.where(F.col("reason").isNotNull()).selectExpr(
        "track_id", "playlist_id", "reason",
        "CASE reason WHEN 'genre_not_listed' THEN 'playlist_genre' WHEN 'measure_unparsed' THEN _unparsed "
        "WHEN 'measure_not_finite' THEN _not_finite ELSE 'track_album_release_date' END AS column",
        "playlist_genre", "track_album_release_date", *[f"raw_{c}" for c in MEASURES])
    rejects = rejects.selectExpr(
        "track_id", "playlist_id", "reason", "column",
        f"CASE column WHEN 'playlist_genre' THEN playlist_genre "
        f"WHEN 'track_album_release_date' THEN track_album_release_date {raw_of} END AS raw_value")
    rejects = materialize(rejects, "song_rejects")
    rejects.write.mode("overwrite").parquet(output_dir(spark, "song_quarantine"))
    rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")).write.mode("overwrite").parquet(
        output_dir(spark, "song_reject_counts"))
    return rejects


# --- profile --------------------------------------------------------------------------

def column_kinds_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric or categorical kind of each column of the cast song table, in order."""
    cast = song_cast_measures(spark, data_dir)
    kinds = column_kinds(cast)
    return spark.createDataFrame(kinds, "column string, position int, kind string")


def song_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the raw table and of the clean table."""
    raw = read_songs(spark, data_dir)
    counts = raw.agg(F.count(F.lit(1)).alias("n_raw"), F.count_if(genre_listed()).alias("n_clean"))
    return counts.select(F.expr(
        f"inline(array(named_struct('stage', 'raw', 'n_rows', CAST(n_raw AS BIGINT), "
        f"'n_columns', {len(SONG_COLUMNS)}), named_struct('stage', 'clean', "
        f"'n_rows', CAST(n_clean AS BIGINT), 'n_columns', {len(CLEAN_COLUMNS)})))"))


def song_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, position, type and non-null count of each column of the cast table."""
    return pr.column_info(song_cast_measures(spark, data_dir))


def song_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each measure's finite values."""
    return pr.describe(clean_from(add_row_id(read_songs(spark, data_dir))), MEASURES)


def song_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statistics with approximate quartiles (rank error about 1e-4)."""
    return pr.describe(clean_from(add_row_id(read_songs(spark, data_dir))), MEASURES, approx=True,
                       accuracy=10_000)


def song_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column after casting (null, or NaN for a measure), and for the
    measures the count of non-null text that failed to parse."""
    raw = read_songs(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("_n")]
    measures = set(MEASURES)
    for i, c in enumerate(SONG_COLUMNS):
        if c in measures:
            x = parse_double(c)
            aggs.append(F.count_if(x.isNull() | F.isnan(x)).alias(f"m{i}"))
            aggs.append(F.count_if(F.col(c).isNotNull() & x.isNull()).alias(f"u{i}"))
        else:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"m{i}"))
    wide = raw.agg(*aggs)
    rows = ", ".join(
        f"named_struct('column', '{c}', 'position', {i + 1}, 'n_missing', CAST(m{i} AS BIGINT), "
        f"'n_unparsed', {f'CAST(u{i} AS BIGINT)' if c in measures else 'CAST(NULL AS BIGINT)'})"
        for i, c in enumerate(SONG_COLUMNS))
    return wide.select(F.expr(f"inline(array({rows}))"))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 equal-width bins of each measure's finite values over the clean rows."""
    clean = clean_from(add_row_id(read_songs(spark, data_dir)))
    return pr.histogram(clean, MEASURES, 50)


def genre_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genre values and their rows, before and after cleaning."""
    raw = read_songs(spark, data_dir)
    return genre_report(raw, raw.where(genre_listed()))


def genre_value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct genre values (null counts as one) before and after cleaning."""
    raw = read_songs(spark, data_dir)
    g = F.col("playlist_genre")
    agg = raw.agg(
        (F.count_distinct(g) + F.max(g.isNull().cast("int"))).alias("raw"),
        F.count_distinct(F.when(genre_listed(), g)).alias("clean"))
    return agg.select(F.expr("inline(array(named_struct('stage', 'raw', 'n_values', "
                             "CAST(coalesce(raw, 0) AS BIGINT)), named_struct('stage', 'clean', "
                             "'n_values', CAST(coalesce(clean, 0) AS BIGINT))))"))


def song_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 raw rows sorted by all 23 columns (nulls first), numbered."""
    return head(read_songs(spark, data_dir), 20, SONG_COLUMNS)


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per (genre, subgenre) over the subgenre catalog, zero counts included."""
    clean = read_songs(spark, data_dir).where(genre_listed() & F.col("playlist_subgenre").isNotNull())
    return _catalog_counts(clean.groupBy("playlist_genre", "playlist_subgenre").agg(
        F.count(F.lit(1)).alias("n_rows")), read_subgenres(spark, data_dir))


def _catalog_counts(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    cat = catalog.select("playlist_genre", "playlist_subgenre", F.lit(True).alias("in_catalog"))
    # The catalog is a fixed 24-row table.
    return (counts.join(F.broadcast(cat), ["playlist_genre", "playlist_subgenre"], "full")
            .select("playlist_genre", "playlist_subgenre",
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


def genre_subgenre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre and subgenre counts with shares of all rows and of their genre."""
    clean = read_songs(spark, data_dir).where(genre_listed() & F.col("playlist_subgenre").isNotNull())
    shares = pr.nested_shares(clean, "playlist_genre", "playlist_subgenre")
    return shares.select(
        F.when(F.col("level") == "outer", F.lit("genre")).otherwise(F.lit("subgenre")).alias("level"),
        "playlist_genre", "playlist_subgenre", "n_rows", "share_total",
        F.col("share_in_outer").alias("share_in_genre"))


def genre_mean_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six genres ranked by mean finite popularity, highest first."""
    clean = clean_from(add_row_id(read_songs(spark, data_dir)))
    means = pr.group_mean(clean, ["playlist_genre"], "track_popularity")
    listed = spark.createDataFrame([(g,) for g in GENRES], "playlist_genre string")
    full = listed.join(means, "playlist_genre", "left").select(
        "playlist_genre", "mean", F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"))
    ranked = pr.rank_groups(full, "playlist_genre")
    return ranked.select("rank", "playlist_genre", F.col("mean").alias("mean_popularity"), "n_values")


def _filtered_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_songs(spark, data_dir).where(genre_listed())
    return rows.withColumn("track_popularity", parse_double("track_popularity"))


def top_artists_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten artists with the highest mean popularity."""
    return pr.top_k_groups(_filtered_popularity(spark, data_dir), "track_artist", "track_popularity", 10)


def top_albums_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten album names with the highest mean popularity (albums sharing a name are one group)."""
    return pr.top_k_groups(_filtered_popularity(spark, data_dir), "track_album_name",
                           "track_popularity", 10)


def top_subgenres_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten subgenres with the highest mean popularity."""
    return pr.top_k_groups(_filtered_popularity(spark, data_dir), "playlist_subgenre",
                           "track_popularity", 10)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation of every pair of measures, long form."""
    clean = clean_from(add_row_id(read_songs(spark, data_dir)))
    return pr.correlation_matrix(clean, MEASURES, "spearman")


def measure_correlations_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of measures, long form."""
    clean = clean_from(add_row_id(read_songs(spark, data_dir)))
    return pr.correlation_matrix(clean, MEASURES, "pearson")


def song_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct and null counts of the identifier and name columns."""
    return pr.key_cardinality(read_songs(spark, data_dir), KEY_COLUMNS)


def song_key_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct counts of the identifier and name columns."""
    return pr.key_cardinality(read_songs(spark, data_dir), KEY_COLUMNS, approx=True)


def song_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory profile in one long table: ``section, item, metric, value, text``."""
    def part(df: DataFrame, section: str, item: str, metrics: list[str], text: str | None = None):
        stack = ", ".join(
            f"named_struct('metric', '{m}', 'value', CAST(`{m}` AS DOUBLE))" for m in metrics)
        return df.select(F.lit(section).alias("section"),
                         F.col(item).cast("string").alias("item"),
                         (F.col(text).cast("string") if text else F.lit(None).cast("string")).alias("text"),
                         F.expr(f"inline(array({stack}))")).select("section", "item", "metric", "value", "text")

    shape = song_shape(spark, data_dir)
    parts = [
        part(shape, "shape", "stage", ["n_rows", "n_columns"]),
        part(song_column_info(spark, data_dir), "columns", "column", ["position", "non_null"], "type"),
        part(song_describe(spark, data_dir), "describe", "measure",
             ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        part(song_null_counts(spark, data_dir), "missing", "column", ["n_missing", "n_unparsed"]),
        part(measure_histograms(spark, data_dir).withColumn(
            "item", F.concat_ws("#", "measure", F.col("bin").cast("string"))),
            "histogram", "item", ["lower", "upper", "n"]),
        part(genre_subgenre_shares(spark, data_dir).withColumn(
            "item", F.concat_ws("/", "playlist_genre", "playlist_subgenre")),
            "genre_shares", "item", ["n_rows", "share_total", "share_in_genre"], "level"),
        part(measure_correlations(spark, data_dir).withColumn("item", F.concat_ws("~", "col_a", "col_b")),
             "spearman", "item", ["n_pairs", "corr"]),
        part(genre_mean_popularity(spark, data_dir), "genre_popularity", "playlist_genre",
             ["rank", "mean_popularity", "n_values"]),
        part(top_artists_by_popularity(spark, data_dir), "top_artists", "track_artist",
             ["rank", "mean_popularity", "n_values"]),
        part(top_albums_by_popularity(spark, data_dir), "top_albums", "track_album_name",
             ["rank", "mean_popularity", "n_values"]),
        part(top_subgenres_by_popularity(spark, data_dir), "top_subgenres", "playlist_subgenre",
             ["rank", "mean_popularity", "n_values"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- features ---------------------------------------------------------------------------

@dataclass
class SongFeatures:
    """The fitted feature build over the usable clean rows."""

    rows: DataFrame            # id, playlist_genre, playlist_subgenre, raw (20 doubles)
    genre_index: DataFrame     # value, idx, n_fit
    genres: list[str]          # fitted genres in index order
    dimensions: list[str]      # names of the 20 dimensions
    scaler: fe.ScalerStats
    pca: fe.PcaModel
    n_rows: int

    def model(self, k: int = N_COMPONENTS) -> fe.FeatureModel:
        """What new rows need to be placed among these, with all dimensions in use."""
        return fe.FeatureModel(MEASURES, "playlist_genre", self.genres, ["release_year"], self.scaler.means, self.scaler.stds,
                               self.pca.components[:k].tolist())

    def standardized(self) -> DataFrame:
        return self.rows.select("id", "playlist_genre", "playlist_subgenre",
                                self.scaler.standardize("raw").alias("scaled"))

    def projected(self, k: int = N_COMPONENTS) -> DataFrame:
        scaled = self.standardized()
        return scaled.select("id", "playlist_genre", "playlist_subgenre",
                             self.pca.project("scaled", k).alias("features"))


def usable_rows(clean: DataFrame) -> DataFrame:
    """Clean rows with 13 finite measures and a release year."""
    cond = is_finite(MEASURES[0])
    for c in MEASURES[1:]:
        cond = cond & is_finite(c)
    year = extract_year("track_album_release_date")
    return clean.withColumn("release_year", year).where(cond & F.col("release_year").isNotNull())


def fit_song_features(spark: SparkSession, data_dir: str, drop: tuple[str, ...] = (),
                      clean: DataFrame | None = None) -> SongFeatures:
    """Fit the genre index, scaler and principal components on every usable row.

    ``drop`` removes dimensions before scaling: 'genre' drops the six
    one-hot slots, a measure name drops that measure.
    """
    clean = clean if clean is not None else _clean(spark, data_dir)
    usable = materialize(usable_rows(clean), "usable_songs")
    index = materialize(fe.fit_string_index(usable, "playlist_genre"), "genre_index")
    idx_rows = index.orderBy("idx").collect()
    genres = [r["value"] for r in idx_rows]
    with_idx = fe.apply_string_index(usable, "playlist_genre", index, "genre_idx", len(genres))
    measures = [m for m in MEASURES if m not in drop]
    parts = [F.array(*[F.col(m) for m in measures])]
    dims = list(measures)
    if "genre" not in drop:
        parts.append(fe.one_hot("genre_idx", len(genres)))
        dims += [f"genre_{g}" for g in genres]
    parts.append(F.array(F.col("release_year").cast("double")))
    dims.append("release_year")
    rows = materialize(with_idx.select("id", "playlist_genre", "playlist_subgenre",
                                       fe.assemble(parts).alias("raw")), "feature_rows")
    scaler = fe.fit_scaler(rows, "raw", len(dims))
    scaled = rows.select(scaler.standardize("raw").alias("scaled"))
    n, cov = fe.covariance(scaled, "scaled", len(dims))
    return SongFeatures(rows=rows, genre_index=index, genres=genres, dimensions=dims, scaler=scaler,
                        pca=fe.fit_pca(cov), n_rows=n)


def genre_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre index fitted on the usable rows, for every genre value of the raw table."""
    clean = _clean(spark, data_dir)
    usable = usable_rows(clean)
    index = materialize(fe.fit_string_index(usable, "playlist_genre"), "genre_index")
    m = index.count()
    values = read_songs(spark, data_dir).select("playlist_genre").distinct()
    side = F.broadcast(index) if m <= fe.MAX_BROADCAST_CATEGORIES else index
    return (values.join(side, values["playlist_genre"] == side["value"], "left")
            .select("playlist_genre", F.coalesce("idx", F.lit(m)).cast("int").alias("genre_idx"),
                    F.coalesce("n_fit", F.lit(0)).cast("long").alias("n_fit")))


def genre_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot genre slots of every usable row, in fitted index order."""
    usable = materialize(usable_rows(_clean(spark, data_dir)), "usable_songs")
    index = materialize(fe.fit_string_index(usable, "playlist_genre"), "genre_index")
    m = index.count()
    with_idx = fe.apply_string_index(usable, "playlist_genre", index, "genre_idx", m)
    return with_idx.select("id", "playlist_genre", "genre_idx", fe.one_hot("genre_idx", m).alias("genre_ohe"))


def song_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 unscaled feature values of every usable row."""
    f = fit_song_features(spark, data_dir)
    return f.rows.select("id", "playlist_genre", "playlist_subgenre", F.col("raw").alias("features"))


def song_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each of the 20 dimensions, saved with the features."""
    f = fit_song_features(spark, data_dir)
    rows = [(i + 1, d, f.scaler.means[i], f.scaler.stds[i],
             None if f.scaler.stds[i] is None else bool(f.scaler.stds[i] == 0))
            for i, d in enumerate(f.dimensions)]
    out = spark.createDataFrame(rows, "position int, dimension string, mean double, std double, "
                                      "constant boolean")
    out.write.mode("overwrite").parquet(output_dir(spark, "song_scaler_stats"))
    return out


def song_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable row's 20 dimensions standardised by mean and sample deviation."""
    return fit_song_features(spark, data_dir).standardized()


def song_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained and cumulative variance of every principal component."""
    f = fit_song_features(spark, data_dir)
    explained = f.pca.explained
    cumulative = np.cumsum(explained)
    rows = [(k + 1, float(e), float(c)) for k, (e, c) in enumerate(zip(explained, cumulative))]
    return spark.createDataFrame(rows, "component int, explained double, cumulative double")


def song_pca_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest number of components whose cumulative variance reaches 80%."""
    f = fit_song_features(spark, data_dir)
    k, cum = fe.choose_k(f.pca.explained, PCA_TARGET)
    return spark.createDataFrame([(PCA_TARGET, k, cum)], "target double, k int, cumulative double")


def song_pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings of the 14 leading components, one row per component and dimension."""
    f = fit_song_features(spark, data_dir)
    rows = [(k + 1, d, p + 1, float(f.pca.components[k][p]))
            for k in range(min(N_COMPONENTS, len(f.dimensions))) for p, d in enumerate(f.dimensions)]
    return spark.createDataFrame(rows, "component int, dimension string, position int, loading double")


def song_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardised 14-component feature vector of every usable row, written as a table."""
    f = fit_song_features(spark, data_dir)
    out = f.projected(N_COMPONENTS)
    path = output_dir(spark, "song_features")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- clustering of songs --------------------------------------------------------------------

def _cluster_songs(points: DataFrame, dim: int, eps: float, min_pts: int) -> db.DbscanResult:
    return db.dbscan(points, eps, min_pts, dim=dim, id_col="id", vec_col="features")


def song_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean song rows that DBSCAN (2, 20) over their 14 features leaves as noise."""
    rows = songs_with_ids(spark, data_dir)
    f = fit_song_features(spark, data_dir, clean=clean_from(rows))
    pts = materialize(f.projected(N_COMPONENTS).select("id", "features"), "song_points")
    res = _cluster_songs(pts, N_COMPONENTS, EPS, MIN_PTS)
    noise = res.labels.where(F.col("cluster") == db.NOISE).select("id")
    return rows.join(noise, "id", "left_semi").select(
        "track_id", "track_name", "track_artist", "playlist_id", "playlist_genre", "playlist_subgenre")


def song_cluster_subgenre_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the usable songs against their genres and subgenres from the label side table.

    One row per (cluster, genre, subgenre): n_rows and its share of the cluster.
    """
    clean = _clean(spark, data_dir)
    labels = clean.select("id", "playlist_genre", "playlist_subgenre")
    f = fit_song_features(spark, data_dir, clean=clean)
    pts = materialize(f.projected(N_COMPONENTS).select("id", "features"), "song_points")
    res = _cluster_songs(pts, N_COMPONENTS, EPS, MIN_PTS)
    joined = res.labels.select("id", "cluster").join(labels, "id")
    counts = joined.groupBy("cluster", "playlist_genre", "playlist_subgenre").agg(
        F.count(F.lit(1)).alias("n_rows"))
    from pyspark.sql.window import Window

    total = F.sum("n_rows").over(Window.partitionBy("cluster"))
    return counts.select("cluster", "playlist_genre", "playlist_subgenre",
                         F.col("n_rows").cast("long"), (F.col("n_rows") / total).alias("share"))


def song_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading genre and mean measures of each song cluster's core rows, and of the noise rows."""
    clean = _clean(spark, data_dir)
    f = fit_song_features(spark, data_dir, clean=clean)
    pts = materialize(f.projected(N_COMPONENTS).select("id", "features"), "song_points")
    labels = _cluster_songs(pts, N_COMPONENTS, EPS, MIN_PTS).labels
    profiled = labels.where(F.col("is_core") | (F.col("cluster") == db.NOISE)).select("id", "cluster")
    measures = [*MEASURES, "release_year"]
    genres = usable_rows(clean).join(profiled, "id").groupBy("cluster", "playlist_genre").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(m) for m in measures])
    first = F.min(F.struct((-F.col("n")).alias("less"), "playlist_genre"))
    rows = genres.groupBy("cluster").agg(F.sum("n").alias("n_rows"), first.alias("top"),
                                         *[(F.sum(m) / F.sum("n")).alias(f"mean_{m}") for m in measures])
    return rows.select("cluster", (F.col("cluster") == db.NOISE).alias("is_noise"), "n_rows",
                       F.col("top.playlist_genre").alias("top_genre"),
                       (-F.col("top.less") / F.col("n_rows")).alias("top_genre_share"),
                       *[f"mean_{m}" for m in measures])


def fit_song_clusters(spark: SparkSession, clean: DataFrame, model_path: str, cores_path: str) -> None:
    """Fit the features and clusters of ``clean`` songs and save what placing other songs takes.

    ``model_path`` gets the encoding, scaling and components, ``cores_path`` the core rows with their features, cluster and
    its number of core rows.
    """
    fitted = fit_song_features(spark, "", clean=clean)
    fitted.model().save(spark, model_path)
    pts = materialize(fitted.projected(N_COMPONENTS).select("id", "features"), "song_points")
    components = _cluster_songs(pts, N_COMPONENTS, EPS, MIN_PTS).components
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_cores"))
    cores = pts.join(components, "id").join(sizes, "component")
    cores.select("id", "features", F.col("component").alias("cluster"), "cluster_cores").write.mode("overwrite").parquet(cores_path)


def place_songs(spark: SparkSession, clean: DataFrame, model_path: str, cores_path: str) -> DataFrame:
    """``id, features, core_distance, cluster, cluster_cores`` of each usable song, from saved files and with nothing fitted.

    A song joins the cluster of the nearest core row within the radius; without one it is -1, with no distance.
    """
    songs = fe.FeatureModel.load(spark, model_path).features(usable_rows(clean)).select("id", "features")
    songs, cores = materialize(songs, "new_songs"), spark.read.parquet(cores_path)
    nearest = nearest_within(songs, cores, EPS, dim=N_COMPONENTS).withColumnRenamed("distance", "core_distance")
    placed = nearest.join(cores.select(F.col("id").alias("nearest"), "cluster", "cluster_cores"), "nearest").drop("nearest")
    return songs.join(placed, "id", "left").select(
        "id", "features", "core_distance", F.coalesce("cluster", F.lit(db.NOISE)).cast("long").alias("cluster"),
        F.coalesce("cluster_cores", F.lit(0)).cast("long").alias("cluster_cores"))


def song_new_releases(spark: SparkSession, data_dir: str, since: int = NEW_SINCE) -> DataFrame:
    """The clusters of older songs that songs released from ``since`` on belong to.

    Everything is fitted on the older songs and saved as ``song_feature_model`` and ``song_cluster_cores``; the new ones are
    placed from those files, each for itself.
    """
    rows = songs_with_ids(spark, data_dir)
    clean, new = clean_from(rows), extract_year("track_album_release_date") >= since
    paths = output_dir(spark, "song_feature_model"), output_dir(spark, "song_cluster_cores")
    fit_song_clusters(spark, clean.where(~new), *paths)
    placed = place_songs(spark, clean.where(new), *paths)
    return rows.select("id", "track_id", "playlist_id", "playlist_genre").join(placed, "id").drop("id")


#: Variants of the ablation: the dimensions each removes.
ABLATION_VARIANTS = [("full", ()), ("no_genre", ("genre",)), ("no_genre_mode", ("genre", "mode"))]
#: Extra settings run for the smallest variant, to see how tighter radii split it.
ABLATION_EXTRA = [(1.7, 10), (1.6, 10), (1.2, 5)]


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recluster without the genre slots, then also without mode, and compare with the full set."""
    clean = _clean(spark, data_dir)
    parts = []
    for variant, drop in ABLATION_VARIANTS:
        f = fit_song_features(spark, data_dir, drop=drop, clean=clean)
        k = min(N_COMPONENTS, len(f.dimensions))
        pts = materialize(f.projected(k).select("id", "features"), "song_points")
        settings = [(EPS, MIN_PTS)] + (ABLATION_EXTRA if variant == "no_genre_mode" else [])
        for eps, min_pts in settings:
            res = _cluster_songs(pts, k, eps, min_pts)
            s = materialize(db.clustering_summary(res.labels), "summary")
            parts.append(s.select(F.lit(variant).alias("variant"), F.lit(eps).alias("eps"),
                                  F.lit(min_pts).alias("min_pts"), "n_points", "n_clusters", "n_core",
                                  "n_border", "n_noise"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def song_clustering_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw songs to scored clusters: ingest, features fitted on all rows, a seeded 50% sample
    clustered by DBSCAN (2, 20), labelled results written, and scores with noise as a cluster.

    One summary row.
    """
    rows = songs_with_ids(spark, data_dir)
    clean = materialize(clean_from(rows), "clean_songs")
    f = fit_song_features(spark, data_dir, clean=clean)
    projected = f.projected(N_COMPONENTS)
    sample = materialize(ev.keyed_sample(projected, "id", SAMPLE_FRACTION, SAMPLE_SEED), "song_sample")
    res = _cluster_songs(sample.select("id", "features"), N_COMPONENTS, EPS, MIN_PTS)
    labelled = db.attach_clusters(sample, res.labels, id_col="id")
    path = output_dir(spark, "song_clustering_results")
    labelled.write.mode("overwrite").parquet(path)
    labelled = spark.read.parquet(path)
    summary = db.clustering_summary(res.labels)
    s = ev.scores(labelled, label_col="cluster", vec_col="features", id_col="id", dim=N_COMPONENTS)
    k = F.lit(1)
    counts = clean.agg(F.count(F.lit(1)).alias("n_clean")).withColumn("_k", k)
    usable = f.rows.agg(F.count(F.lit(1)).alias("n_usable")).withColumn("_k", k)
    out = (counts.join(usable, "_k").join(summary.withColumn("_k", k), "_k")
           .join(s["calinski_harabasz"].select(F.col("score").alias("calinski_harabasz")).withColumn("_k", k), "_k")
           .join(s["davies_bouldin"].select(F.col("score").alias("davies_bouldin")).withColumn("_k", k), "_k")
           .join(s["silhouette"].select(F.col("score").alias("silhouette")).withColumn("_k", k), "_k"))
    explained = float(np.sum(f.pca.explained[:N_COMPONENTS]))
    return out.select(F.col("n_clean").cast("long"), F.col("n_usable").cast("long"),
                      F.col("n_points").alias("n_sampled"), "n_clusters", "n_core", "n_border", "n_noise",
                      "largest_cluster", F.lit(explained).alias("pca_variance_kept"),
                      "calinski_harabasz", "davies_bouldin", "silhouette")


# --- reference SQL (DuckDB dialect) over the songs and subgenres tables ---------------

#: Row and column counts of the raw and the clean table.
SONG_SHAPE_SQL = """
SELECT 'raw' AS stage, count(*) AS n_rows, 23 AS n_columns FROM songs
UNION ALL
SELECT 'clean', count(*), 17 FROM songs
WHERE playlist_genre IN ('pop', 'rock', 'rap', 'edm', 'r&b', 'latin')
"""

#: Distinct genre values with row counts before and after the genre filter.
GENRE_VALUES_SQL = """
SELECT 'raw' AS stage, playlist_genre, count(*) AS n_rows FROM songs GROUP BY playlist_genre
UNION ALL
SELECT 'clean', playlist_genre, count(*) FROM songs
WHERE playlist_genre IN ('pop', 'rock', 'rap', 'edm', 'r&b', 'latin') GROUP BY playlist_genre
"""

#: Number of distinct genre values, null counted as one, before and after the filter.
GENRE_VALUE_COUNT_SQL = """
SELECT 'raw' AS stage, count(DISTINCT playlist_genre) + max(CASE WHEN playlist_genre IS NULL THEN 1 ELSE 0 END) AS n_values
FROM songs
UNION ALL
SELECT 'clean', count(DISTINCT playlist_genre) FROM songs
WHERE playlist_genre IN ('pop', 'rock', 'rap', 'edm', 'r&b', 'latin')
"""

#: Clean rows per (genre, subgenre) over the catalog, zero counts included.
GENRE_COUNTS_SQL = """
WITH c AS (
  SELECT playlist_genre, playlist_subgenre, count(*) AS n FROM songs
  WHERE playlist_genre IN ('pop', 'rock', 'rap', 'edm', 'r&b', 'latin') AND playlist_subgenre IS NOT NULL
  GROUP BY ALL)
SELECT coalesce(c.playlist_genre, s.playlist_genre) AS playlist_genre,
       coalesce(c.playlist_subgenre, s.playlist_subgenre) AS playlist_subgenre,
       s.playlist_genre IS NOT NULL AS in_catalog, coalesce(c.n, 0) AS n_rows
FROM c FULL OUTER JOIN subgenres AS s
  ON c.playlist_genre = s.playlist_genre AND c.playlist_subgenre = s.playlist_subgenre
"""

#: Exact distinct and null counts of the identifier and name columns.
SONG_KEY_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(DISTINCT {c}) AS n_distinct FROM songs" for c in KEY_COLUMNS)

#: The ten subgenres with the highest mean finite popularity over the genre-filtered rows.
TOP_SUBGENRES_SQL = """
WITH p AS (
  SELECT playlist_subgenre,
         CASE WHEN regexp_full_match(trim(track_popularity), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(track_popularity) AS DOUBLE) END AS x
  FROM songs
  WHERE playlist_genre IN ('pop', 'rock', 'rap', 'edm', 'r&b', 'latin') AND playlist_subgenre IS NOT NULL),
g AS (
  SELECT playlist_subgenre, avg(x) FILTER (WHERE isfinite(x)) AS mean_popularity,
         count(*) FILTER (WHERE isfinite(x)) AS n_values
  FROM p GROUP BY playlist_subgenre)
SELECT CAST(row_number() OVER (ORDER BY mean_popularity DESC, playlist_subgenre) AS INTEGER) AS rank,
       playlist_subgenre, mean_popularity, n_values
FROM g WHERE n_values > 0 ORDER BY rank LIMIT 10
"""
