"""DataFrame operators: cleaning, marts, quality checks, restatements and reports."""
