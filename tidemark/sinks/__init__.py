"""Storage of datasets: versioned, publish-on-success tables and streaming append tables."""
