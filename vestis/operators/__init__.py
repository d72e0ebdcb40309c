"""DataFrame building blocks: keys, staging, dimensions, facts and marts."""
