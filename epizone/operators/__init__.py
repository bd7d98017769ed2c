"""DataFrame -> DataFrame operators: projections, joins, de-duplication, reports, clustering."""
