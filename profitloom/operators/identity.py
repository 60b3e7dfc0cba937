"""Resolve SKU codes to products using connected components over shared marketplace listings.

SKU renames are rare, so most shops have few links and are resolved with union-find in a single task. Shops with more
links use alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). That algorithm takes a logarithmic number of steps for a chain of any length, never increases the number
of links, and aggregates a SKU's neighbours to their minimum without collecting them.

Both algorithms rewrite the ``sku`` -> ``lower`` links until each SKU links only to the smallest SKU in its component.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from profitloom.functions.cells import is_not_blank
from profitloom.functions.sql import named_columns, only_if, explode_rows
from profitloom.layout import ITEM_KEY
from profitloom.skew import transform_by_group_size, join_lookup
from profitloom.sources.scratch import stage

_LISTING_KEY = ("shop_id", "listing")


def resolve_identity_groups(sku_rows: DataFrame) -> DataFrame:
    """Return one row per shop and SKU with its group's smallest SKU, SKU count and listing count."""
    listing_expr = only_if(is_not_blank("listing_ref"), "listing_ref")
    sku_listings = stage(
        sku_rows.filter("sku IS NOT NULL")
        .select(*ITEM_KEY, *named_columns(listing=listing_expr))
        .distinct()
    )
    # Link each SKU to its listing's smallest SKU instead of generating all pairs.
    min_skus = (
        sku_listings.filter("listing IS NOT NULL")
        .groupBy(*_LISTING_KEY)
        .agg(*named_columns(lower="min(sku)"))
    )
    links = (
        join_lookup(sku_listings, min_skus, _LISTING_KEY)
        .filter("sku > lower")
        .select(*ITEM_KEY, "lower")
        .distinct()
    )
    roots = transform_by_group_size(
        stage(links), ["shop_id"], ordinary=_run_union_find, large=_contract_to_stars
    )

    listing_counts = min_skus.selectExpr("shop_id", "lower AS sku", "1 AS listings")
    members = stage(
        sku_listings.selectExpr(*ITEM_KEY, "0 AS listings")
        .unionByName(listing_counts)
        .groupBy(*ITEM_KEY)
        .agg(*named_columns(listings="sum(listings)"))
        .join(roots, list(ITEM_KEY), "left")
        .selectExpr(*ITEM_KEY, "listings", "ifnull(lower, sku) AS group_sku")
    )
    sizes = members.groupBy("shop_id", "group_sku").agg(
        *named_columns(group_skus="count(*)", group_listings="sum(listings)")
    )
    return join_lookup(members.drop("listings"), sizes, ["shop_id", "group_sku"])


def _run_union_find(links: DataFrame) -> DataFrame:
    def find_components(shop_links: pa.Table) -> pa.Table:
        parents = {}

        def find_root(sku: str) -> str:
            while sku in parents:
                parents[sku] = parents.get(parents[sku], parents[sku])
                sku = parents[sku]
            return sku

        for link in zip(shop_links["sku"].to_pylist(), shop_links["lower"].to_pylist()):
            lower_root, higher_root = sorted(map(find_root, link))
            if lower_root != higher_root:
                parents[higher_root] = lower_root
        shop_id = shop_links["shop_id"][0].as_py()
        return pa.Table.from_pylist(
            [
                {"shop_id": shop_id, "sku": sku, "lower": find_root(sku)}
                for sku in parents
            ]
        )

    return links.groupBy("shop_id").applyInArrow(
        find_components, "shop_id BIGINT, sku STRING, lower STRING"
    )


def _contract_to_stars(links: DataFrame) -> DataFrame:
    while not _is_star_forest(links):
        links = stage(_small_star(_large_star(links)))
    return links


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.select(
        "shop_id",
        explode_rows(
            {"node": "sku", "leaves": "true"}, {"node": "lower", "leaves": "false"}
        ),
    )
    nodes = endpoints.groupBy("shop_id", "node").agg(
        *named_columns(unsettled="bool_or(leaves) AND count(*) > 1")
    )
    return nodes.filter("unsettled").isEmpty()


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy(*ITEM_KEY).agg(*named_columns(lowest="min(lower)"))


def _large_star(links: DataFrame) -> DataFrame:
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("sku", "lower")
    return join_lookup(links, min_neighbours, ["shop_id", "lower"], "left").selectExpr(
        *ITEM_KEY, "ifnull(lowest, lower) AS lower"
    )


def _small_star(links: DataFrame) -> DataFrame:
    links_with_min = join_lookup(links, _find_min_neighbours(links), ITEM_KEY)
    return links_with_min.selectExpr(
        "shop_id", "IF(lower = lowest, sku, lower) AS sku", "lowest AS lower"
    ).distinct()
