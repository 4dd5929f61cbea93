"""DataFrame-to-DataFrame building blocks of the clickstream jobs."""
