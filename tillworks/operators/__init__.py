"""DataFrame transformations for cleaning, modelling and auditing sales, plus shared utilities."""
