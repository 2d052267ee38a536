"""DataFrame transformations for cleaning, the star schema, peer benchmarks and scoring."""
