"""Map layers: parsed report locations, tiles, proximity, zones and GeoJSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.functions import geo, parse
from gridfold.functions.text import code, person_name
from gridfold.operators import geo as geo_ops
from gridfold.operators.graph import connected_components
from gridfold.operators.relational import first_sites, join_summary
from gridfold.operators.rows import latest_per_key
from gridfold.plans.common import month_of, registry, score_col, visits
from gridfold.session import work_dir
from gridfold.sources.tables import VISIT_COLUMNS, table, write_table


def clean_visit_coordinates(spark: SparkSession, base: str) -> DataFrame:
    v = visits(spark, base)
    loc = parse.location("location")
    return v.select("report_id", "ingested_at", loc["lat"].alias("lat"),
                    loc["lon"].alias("lon"), loc["flag"].alias("flag"))


def report_points(spark: SparkSession, base: str, unique: bool = True) -> DataFrame:
    """Reports whose location parses to an in-range point, with lat and lon."""
    v = visits(spark, base, unique=unique)
    loc = parse.location("location")
    return (v.withColumn("__loc", loc).where(F.col("__loc.flag") == "ok")
             .withColumn("lat", F.col("__loc.lat")).withColumn("lon", F.col("__loc.lon"))
             .drop("__loc"))


def valid_sites(spark: SparkSession, base: str) -> DataFrame:
    s = registry(spark, base)
    return s.where(geo.valid_point("lat", "lon"))


def viewport_sites(spark: SparkSession, base: str) -> DataFrame:
    s = registry(spark, base)
    return geo_ops.viewport_filter(s, "lat", "lon", south=-30.0, west=170.0,
                                   north=0.0, east=-170.0).select("site_id", "lat", "lon")


def tile_cluster_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count, active weight, centre and bounds of sites per tile, zooms 0-10."""
    s = valid_sites(spark, base)
    return geo_ops.tile_clusters(s, "lat", "lon", list(range(11)), [
        F.count(F.lit(1)).alias("n_sites"),
        F.sum(F.when(parse.truthy("active"), 1).otherwise(0)).cast("long").alias("weight"),
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon")])


def heatmap_by_day(spark: SparkSession, base: str, zoom: int = 8) -> DataFrame:
    p = report_points(spark, base)
    x, y = geo.tile_xy("lat", "lon", zoom)
    return (p.groupBy(F.to_date("submitted_at").alias("day"), x.alias("x"), y.alias("y"))
             .agg(F.count(F.lit(1)).alias("n")))


def geojson_point(lon, lat, properties) -> F.Column:
    """A GeoJSON Point Feature as JSON text (nulls kept as JSON null)."""
    feature = F.struct(F.lit("Feature").alias("type"),
                       F.struct(F.lit("Point").alias("type"),
                                F.array(lon, lat).alias("coordinates")).alias("geometry"),
                       properties.alias("properties"))
    return F.to_json(feature, {"ignoreNullFields": "false"})


def map_cluster_layer(spark: SparkSession, base: str) -> DataFrame:
    """Report points in the viewport, clustered per tile at zooms 2-6, as GeoJSON."""
    p = report_points(spark, base)
    p = geo_ops.viewport_filter(p, "lat", "lon", south=-40.0, west=100.0, north=10.0, east=-150.0)
    t = geo_ops.tile_clusters(p, "lat", "lon", list(range(2, 7)), [
        F.count(F.lit(1)).alias("n_points"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon")])
    return t.select("zoom", F.col("x").alias("tile_x"), F.col("y").alias("tile_y"), "n_points",
                    "lat", "lon",
                    geojson_point(F.col("lon"), F.col("lat"),
                                  F.struct(F.col("n_points").alias("count"))).alias("feature"))


def _site_points(spark: SparkSession, base: str) -> DataFrame:
    return valid_sites(spark, base).select("site_id", F.col("lat").alias("s_lat"),
                                           F.col("lon").alias("s_lon"))


def visits_near_sites(spark: SparkSession, base: str, km: float = 2.0) -> DataFrame:
    """Every (report row, site) pair within ``km``, through a grid-cell join."""
    p = report_points(spark, base).select("report_id", "ingested_at", "lat", "lon")
    pairs = geo_ops.radius_join(p, _site_points(spark, base), km)
    return pairs.select("report_id", "ingested_at", "site_id",
                        F.bround("km_exact", 3).alias("km"))


def nearest_sites(spark: SparkSession, base: str, k: int = 3, km: float = 25.0) -> DataFrame:
    """The ``k`` nearest sites within ``km`` of each report row."""
    p = report_points(spark, base).select("report_id", "ingested_at", "lat", "lon")
    near = geo_ops.nearest_k(p, _site_points(spark, base), [], k, km)
    return near.select("report_id", "ingested_at", F.col("k").cast("int").alias("k"), "site_id",
                       F.bround("km_exact", 3).alias("km"))


def visit_location_mismatch(spark: SparkSession, base: str, km: float = 1.0) -> DataFrame:
    """Reports more than ``km`` from their site, and whether swapping lat/lon fixes it."""
    p = report_points(spark, base).withColumn("__code", code("site_code"))
    s = valid_sites(spark, base).select(code("site_code").alias("__code"), "site_id",
                                        F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    j = p.join(s, "__code")
    d = geo.haversine_km(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon"))
    swapped = geo.haversine_km(F.col("lon"), F.col("lat"), F.col("s_lat"), F.col("s_lon")) <= km
    return (j.withColumn("__d", d).where(F.col("__d") > km)
             .select("report_id", "ingested_at", "site_id", F.bround("__d", 3).alias("km"),
                     swapped.alias("swapped")))


def zone_polygons(spark: SparkSession, base: str) -> DataFrame:
    z = table(spark, base, "zones")
    return z.select("zone_id", "zone_name", "region_code",
                    geo_ops.polygon_rings("geometry").alias("rings"), "geometry")


def site_zones(spark: SparkSession, base: str) -> DataFrame:
    """Every valid site with the smallest zone containing it (sites outside omitted)."""
    s = valid_sites(spark, base).select("site_id", "lat", "lon")
    hits = geo_ops.assign_areas(s, zone_polygons(spark, base).select("zone_id", "rings"),
                                "lat", "lon", "zone_id")
    return hits.groupBy("site_id").agg(F.min("zone_id").alias("zone_id"))


def assign_sites_to_zones(spark: SparkSession, base: str) -> DataFrame:
    s = registry(spark, base).select("site_id")
    return s.join(site_zones(spark, base), "site_id", "left").select("site_id", "zone_id")


def _zone_reports(spark: SparkSession, base: str) -> DataFrame:
    """Reports with the zone of their site; sites are placed first, so reports are joined once."""
    v = visits(spark, base, unique=True).select(code("site_code").alias("__code"), "report_id", "submitted_at")
    s = registry(spark, base).select(code("site_code").alias("__code"), "site_id")
    return join_summary(v, s.join(site_zones(spark, base), "site_id"), "__code")


def zone_monthly_visits(spark: SparkSession, base: str) -> DataFrame:
    r = _zone_reports(spark, base)
    return r.groupBy("zone_id", month_of("submitted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"))


def zone_choropleth_classes(spark: SparkSession, base: str) -> DataFrame:
    """Reports per zone and five quantile classes over all zones.

    The four breaks are one percentile aggregate over the per-zone counts,
    used as a scalar subquery.
    """
    counts = _zone_reports(spark, base).groupBy("zone_id").agg(F.count(F.lit(1)).alias("__n"))
    zones = table(spark, base, "zones").select("zone_id")
    per_zone = (zones.join(counts, "zone_id", "left")
                     .select("zone_id", F.coalesce("__n", F.lit(0)).cast("long").alias("n_rows")))
    breaks = per_zone.select(F.percentile("n_rows", [0.2, 0.4, 0.6, 0.8])).scalar()
    below = sum((F.when(breaks[i] < F.col("n_rows"), 1).otherwise(0) for i in range(4)), F.lit(0))
    return per_zone.select("zone_id", "n_rows", (F.lit(1) + below).cast("int").alias("class"))


def equal_interval_class(value: Column, low: Column, high: Column, classes: int) -> Column:
    """Class 1 to ``classes`` of equal width from ``low`` to ``high``; 1 if these are equal, null for null.

    Each class includes its lower end, the last one both.
    """
    width = (high - low) / classes
    above = sum((F.when(value >= low + width * i, 1).otherwise(0) for i in range(1, classes)), F.lit(0))
    return F.when(value.isNotNull(), F.when(low == high, 1).otherwise(1 + above)).cast("int")


def zone_score_map_layer(spark: SparkSession, base: str, classes: int = 6) -> DataFrame:
    """Every zone as a GeoJSON feature with its mean visit score and a colour class.

    A report counts for the zone in which its site lies.  Sites are placed in
    zones before reports are joined, so no polygon test sees a report.  A
    zone's rings are closed in the feature.
    """
    sites = first_sites(registry(spark, base)).where(geo.valid_point("lat", "lon"))
    zones = zone_polygons(spark, base)
    placed = (geo_ops.assign_areas(sites.select("__code", "lat", "lon"), zones.select("zone_id", "rings"),
                                   "lat", "lon", "zone_id")
              .groupBy("__code").agg(F.min("zone_id").alias("zone_id")))
    scored = visits(spark, base, unique=True).select(code("site_code").alias("__code"), score_col().alias("score"))
    scores = (join_summary(scored.where("score is not null"), placed, "__code").groupBy("zone_id")
              .agg(F.count("*").alias("n_scores"), F.avg("score").alias("mean_score")))
    means = scores.agg(F.min("mean_score").alias("low"), F.max("mean_score").alias("high"))
    low, high = means.select("low").scalar(), means.select("high").scalar()
    found = (zones.join(scores, "zone_id", "left")
                  .withColumn("class", equal_interval_class(F.col("mean_score"), low, high, classes)))
    corners = F.transform("rings", lambda ring: F.transform(ring, lambda p: F.array(p["lon"], p["lat"])))
    feature = F.struct(F.lit("Feature").alias("type"),
                       F.struct(F.lit("Polygon").alias("type"), corners.alias("coordinates")).alias("geometry"),
                       F.struct("zone_id", "zone_name", "class").alias("properties"))
    return found.select("zone_id", F.coalesce("n_scores", F.lit(0)).alias("n_scores"), "mean_score", "class",
                        F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def score_hotspots(spark: SparkSession, base: str, zoom: int = 10, out_path: str | None = None) -> DataFrame:
    """Tiles with their mean visit score, and how unusual it is together with the surroundings.

    A report lies where its site does.  ``z`` well above 0 marks an area of high
    scores, well below 0 one of low scores.  The tiles are stored first.
    """
    sites = first_sites(registry(spark, base)).where(geo.valid_point("lat", "lon"))
    x, y = geo.tile_xy("lat", "lon", zoom)
    scored = visits(spark, base, unique=True).select(code("site_code").alias("__code"), score_col().alias("score"))
    tiles = (join_summary(scored.where("score is not null"), sites.select("__code", x.alias("x"), y.alias("y")), "__code")
             .groupBy("x", "y").agg(F.count(F.lit(1)).alias("n_scores"), F.avg("score").alias("mean_score")))
    path = write_table(tiles, out_path or work_dir(spark, "score_tiles"))
    return geo_ops.tile_hotspots(spark.read.parquet(path), "mean_score", zoom)


def inspector_day_routes(spark: SparkSession, base: str) -> DataFrame:
    """Each inspector's reported locations of a day, joined in time order, with their number and length.

    Of every report the latest version counts.  Only the columns up to the
    location decide which version that is for the values used here, so notes
    and other long texts are not read.
    """
    columns = VISIT_COLUMNS[:VISIT_COLUMNS.index("location") + 1]
    latest = latest_per_key(visits(spark, base).select(*columns), ["report_id"], ["ingested_at"])
    stops = (latest.select("report_id", "submitted_at", person_name("inspector", "lower").alias("inspector"),
                           parse.location("location").alias("at"))
                   .where("inspector is not null and at.flag = 'ok'"))
    stop = F.struct("submitted_at", "report_id", F.col("at.lon").alias("lon"), F.col("at.lat").alias("lat"))
    days = stops.groupBy("inspector", F.to_date("submitted_at").alias("day")).agg(
        F.sort_array(F.collect_list(stop)).alias("stops"))
    path = F.transform("stops", lambda s: F.struct(s["lon"].alias("lon"), s["lat"].alias("lat")))
    legs = F.zip_with(F.slice("path", F.lit(1), F.size("path") - 1), F.slice("path", F.lit(2), F.size("path")),
                      lambda a, b: geo.haversine_km(a["lat"], a["lon"], b["lat"], b["lon"]))
    return (days.withColumn("path", path)
                .select("inspector", "day", F.size("path").cast("long").alias("n_stops"),
                        F.aggregate(legs, F.lit(0.0), lambda km, leg: km + leg).alias("km"), "path"))


def sites_to_geojson(spark: SparkSession, base: str) -> DataFrame:
    s = valid_sites(spark, base)
    props = F.struct("site_id", "site_code", "site_name", "category")
    return s.select("site_id", geojson_point(F.col("lon"), F.col("lat"), props).alias("feature"))


def zones_from_geojson(spark: SparkSession, base: str) -> DataFrame:
    """Typed, closed rings per zone with counts, closure and orientation flags."""
    z = table(spark, base, "zones")
    g = F.from_json("geometry", geo_ops.ZONE_SCHEMA)
    raw = F.transform(g["coordinates"], lambda r: F.transform(
        r, lambda p: F.struct(p[0].alias("lon"), p[1].alias("lat"))))
    d = z.select("zone_id", raw.alias("__raw"), geo_ops.polygon_rings("geometry").alias("rings"))
    return d.select(
        "zone_id", "rings", F.size("rings").alias("n_rings"),
        F.aggregate("rings", F.lit(0), lambda a, r: a + F.size(r)).alias("n_points"),
        F.exists(F.arrays_zip("__raw", "rings"),
                 lambda p: F.size(p["__raw"]) != F.size(p["rings"])).alias("closed_fixed"),
        (geo_ops.signed_area(F.try_element_at("rings", F.lit(1))) < 0).alias("clockwise"))


def duplicate_site_groups(spark: SparkSession, base: str, km: float = 0.05,
                          checkpoint: str | None = None) -> DataFrame:
    """Connected groups of sites linked by distance <= ``km``.

    Sites at the very same point, often a default of the form, are linked to the
    first of them; only one site of each point takes part in the radius join.
    Intermediate edges are written to the shared checkpoint folder.
    """
    s = _site_points(spark, base).select("site_id", "s_lat", "s_lon")
    firsts = s.groupBy("s_lat", "s_lon").agg(F.min("site_id").alias("b"))
    same = join_summary(s.withColumn("__at", F.struct("s_lat", "s_lon")),
                        firsts.select(F.struct("s_lat", "s_lon").alias("__at"), "b"), "__at")
    near = geo_ops.radius_join(firsts.select(F.col("b").alias("a"), F.col("s_lat").alias("lat"), F.col("s_lon").alias("lon")),
                               firsts, km)
    pairs = (near.select("a", "b").unionByName(same.select(F.col("site_id").alias("a"), "b")).where("a <> b"))
    comp = connected_components(pairs, "a", "b",
                                checkpoint or work_dir(spark, "site_groups", fresh=True))
    comp = comp.select(F.col("node").alias("site_id"), F.col("component").alias("group_id"))
    size = comp.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(size, "group_id").select("site_id", "group_id", "group_size")


def kmeans_site_clusters(spark: SparkSession, base: str, k: int = 20, seed: int = 11,
                         rounds: int = 1000) -> DataFrame:
    """Twenty spatial clusters of sites by k-means on unit-sphere coordinates.

    Points are embedded as 3-D unit vectors so clusters do not break at the
    antimeridian; Spark ML's distributed k-means does the iterations.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    s = valid_sites(spark, base).select("site_id", "lat", "lon")
    rl, ro = F.radians("lat"), F.radians("lon")
    e = s.select("site_id", "lat", "lon", (F.cos(rl) * F.cos(ro)).alias("ux"),
                 (F.cos(rl) * F.sin(ro)).alias("uy"), F.sin(rl).alias("uz"))
    feats = VectorAssembler(inputCols=["ux", "uy", "uz"], outputCol="features").transform(e)
    model = KMeans(k=k, seed=seed, maxIter=rounds, featuresCol="features",
                   predictionCol="cluster").fit(feats)
    if model.summary.numIter >= rounds:
        raise RuntimeError(f"k-means has not settled after {rounds} rounds")
    out = model.transform(feats)
    return out.select("site_id", "lat", "lon", F.col("cluster").cast("int").alias("cluster"))
