"""DataFrame-to-DataFrame operators. Each composes with ``DataFrame.transform``."""
