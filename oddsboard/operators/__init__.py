"""DataFrame-to-DataFrame building blocks; chain them with ``DataFrame.transform``."""
