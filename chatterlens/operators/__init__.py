"""DataFrame -> DataFrame operators that chain with ``DataFrame.transform``."""
