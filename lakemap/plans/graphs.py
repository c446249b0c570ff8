"""Jobs that analyse the lineage graph of the lake's scripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemap.operators import catalog, graph, lineage
from lakemap.plans import catalog as catalog_jobs
from lakemap.plans.inputs import lake_script_files
from lakemap.plans.lineage import edges
from lakemap.session import materialize


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake's edge list, extracted once and written for iterative use."""
    return materialize(edges(spark, tables_dir))


def upstream_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table's direct and transitive ancestors with the fewest hops."""
    return graph.upstream_closure(graph_edges(spark, tables_dir))


def downstream_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: number of transitive dependants and the furthest one's distance."""
    return graph.downstream_impact(graph_edges(spark, tables_dir))


def approx_downstream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: estimated number of transitive dependants (sketch propagation)."""
    return graph.approx_downstream(graph_edges(spark, tables_dir))


def lineage_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: hop distance from the lake's original sources."""
    return graph.lineage_depth(graph_edges(spark, tables_dir))


def gold_root_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gold table: the original sources it draws on."""
    return graph.gold_root_sources(graph_edges(spark, tables_dir))


def source_to_gold_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source system: bronze, silver and gold tables fed transitively."""
    return graph.source_to_gold_reach(graph_edges(spark, tables_dir))


def lineage_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independent islands of connected tables."""
    return graph.components(graph_edges(spark, tables_dir))


def lineage_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables caught in dependency cycles, grouped by cycle."""
    return graph.cycles(graph_edges(spark, tables_dir))


def table_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every table in the lineage graph."""
    return graph.pagerank(graph_edges(spark, tables_dir))


def layer_edge_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge counts between each pair of layers."""
    return graph.layer_edge_matrix(edges(spark, tables_dir))


def layer_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Self-loops and backward edges."""
    return graph.layer_order_violations(edges(spark, tables_dir))


def missing_producers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver and gold tables read but built by no script."""
    return graph.missing_producers(edges(spark, tables_dir))


def lineage_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vertex table of the lineage graph."""
    mappings = catalog.catalog_mappings(catalog_jobs.catalog_tables(spark, tables_dir))
    return graph.lineage_nodes(edges(spark, tables_dir), mappings)


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake tables that scripts read but the catalog lacks."""
    mappings = catalog.catalog_mappings(catalog_jobs.catalog_tables(spark, tables_dir))
    return graph.dangling_references(edges(spark, tables_dir), mappings)


def unused_catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake catalog tables that no script builds or reads."""
    return graph.unused_catalog_tables(edges(spark, tables_dir), catalog_jobs.catalog_tables(spark, tables_dir))


def lineage_with_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge with the column counts of its two tables."""
    return graph.lineage_with_catalog(edges(spark, tables_dir), catalog_jobs.inventory(spark, tables_dir))


def column_lineage_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per silver and gold edge, the source table's catalog columns named in the target's scripts."""
    scripts = lake_script_files(spark, tables_dir, ("silver", "gold"))
    return lineage.column_candidates(scripts, catalog.column_inventory(catalog_jobs.scanned_catalog(spark, tables_dir), names=True))
