"""DataFrame transformations for reports, checks and models."""
