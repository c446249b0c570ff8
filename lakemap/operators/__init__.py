"""DataFrame -> DataFrame operators: stages, lineage, graphs, catalogs, change feeds."""
