"""DataFrame transformations for each domain, independent of input and output paths."""
