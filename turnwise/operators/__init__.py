"""DataFrame transformations. They do not read input files or write outputs."""
