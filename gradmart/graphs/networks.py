"""Graph analyses of labour markets, employer aliases, hiring hubs and advert hotspots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.analytics.adverts import (
    filter_postings_with_job_id,
    get_geolocated_adverts,
)
from gradmart.functions.text import company_or_null, normalize_name
from gradmart.operators.components import connected_components, shared_key_edges
from gradmart.operators.joins import Lookup
from gradmart.operators.pagerank import bipartite_pagerank
from gradmart.schemas import POSTING_LOCATION_KEY
from gradmart.session import checkpoint

_PLACE_FIELDS = "country_name string, city_name string"


def labour_market_areas(postings: DataFrame) -> DataFrame:
    """Assign each searched location to an area: its connected component by shared adverts, labelled by its minimum."""
    job_locations = postings.filter(F.col("city_name").isNotNull()).select(
        "job_id", _place_node_id().alias("place")
    )
    self_loops = (
        job_locations.select("place").distinct().selectExpr("place AS a", "place AS b")
    )
    components = connected_components(
        shared_key_edges(job_locations, "job_id", "place").unionByName(self_loops)
    )

    locations = components.select(
        F.from_json("node", _PLACE_FIELDS).alias("place"), "component"
    )
    areas = locations.groupBy("component").agg(
        F.min("place").alias("first"), F.count("*").alias("area_size")
    )
    locations_with_area = Lookup(areas, ["component"]).attach(locations, ["place"])
    return locations_with_area.selectExpr(
        "place.*",
        "first.country_name AS area_country",
        "first.city_name AS area_city",
        "area_size",
    )


def company_alias_groups(postings: DataFrame) -> DataFrame:
    """Map each company name to a canonical name, the most frequent one in its alias group.

    Two names are aliases if they appear on the same advert or differ only in case and spacing. Groups are the
    transitive closure of these matches.
    """
    with_company = postings.filter(company_or_null().isNotNull())
    name_counts = checkpoint(
        with_company.groupBy("company").agg(F.count("*").alias("uses"))
    )
    spelling_edges = name_counts.select(
        F.col("company").alias("a"), normalize_name("company").alias("b")
    )
    components = connected_components(
        shared_key_edges(with_company, "job_id", "company").unionByName(spelling_edges)
    )

    members = checkpoint(
        name_counts.join(components.withColumnRenamed("node", "company"), "company")
    )
    groups = members.groupBy("component").agg(
        F.min(F.struct(-F.col("uses"), "company"))["company"].alias("canonical_name"),
        F.count("*").alias("group_size"),
    )
    return (
        Lookup(groups, ["component"])
        .attach(members, ["company"])
        .select("company", "canonical_name", "group_size")
    )


def city_hiring_rank(postings: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each location's PageRank in the bipartite location-employer graph, weighted by advert count."""
    valid = filter_postings_with_job_id(postings).filter(
        F.col("city_name").isNotNull() & company_or_null().isNotNull()
    )
    advert_counts = valid.groupBy(*POSTING_LOCATION_KEY, "company").agg(
        F.count_distinct("job_id").alias("weight")
    )
    edges = advert_counts.select(
        _place_node_id().alias("left"), F.col("company").alias("right"), "weight"
    )
    scores = bipartite_pagerank(edges, iterations).withColumn(
        "place", F.from_json("node", _PLACE_FIELDS)
    )
    return scores.selectExpr("place.*", "neighbours AS companies", "score")


def posting_hotspots(
    postings: DataFrame, cells_per_degree: int = 32, min_adverts: int = 3
) -> DataFrame:
    """Cluster adjacent grid cells with at least ``min_adverts`` adverts each, labelling clusters by minimum cell."""
    grid_columns = [
        F.floor(F.col(axis) * cells_per_degree).cast("int").alias(name)
        for name, axis in (("cell_y", "latitude"), ("cell_x", "longitude"))
    ]
    cells = (
        get_geolocated_adverts(postings)
        .groupBy(*grid_columns)
        .agg(F.count("*").alias("adverts"))
    )
    # Node IDs are in row-major order. The stride is padded so that adjacency does not wrap from one row to the next.
    stride = 360 * cells_per_degree + 3
    node_id = F.col("cell_y").cast("long") * stride + F.col("cell_x")
    dense_cells = checkpoint(
        cells.filter(F.col("adverts") >= min_adverts).withColumn("node", node_id)
    )

    self_and_forward_neighbours = F.array(
        *(F.col("node") + offset for offset in (0, 1, stride - 1, stride, stride + 1))
    )
    edges = dense_cells.select(
        F.col("node").alias("a"), F.explode(self_and_forward_neighbours).alias("b")
    )
    components = connected_components(
        edges.join(dense_cells.select(F.col("node").alias("b")), "b", "left_semi")
    )
    by_hotspot = dense_cells.join(components, "node").groupBy("component")
    hotspots = by_hotspot.agg(
        F.min(F.struct("cell_y", "cell_x")).alias("first"),
        F.count("*").alias("cells"),
        F.sum("adverts").alias("adverts"),
    )
    return hotspots.select("first.*", "cells", "adverts")


def _place_node_id() -> Column:
    return F.to_json(F.struct(*POSTING_LOCATION_KEY))
