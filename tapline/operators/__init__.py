"""DataFrame operators: projections, aggregations, line validation."""
