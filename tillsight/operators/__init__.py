"""DataFrame operators: current order lines, the sales fact, filters,
measures, lookups, browsing aggregates and distributed row numbering."""
