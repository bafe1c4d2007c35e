"""DataFrame transformations. Chain them with ``DataFrame.transform``."""
