"""DataFrame transformations: inventories, statements, rewrites, counts, comparisons, checks."""
