"""DataFrame-to-DataFrame building blocks: totals, reshaping, rankings, quality checks."""
