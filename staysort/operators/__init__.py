"""DataFrame operators: cleaning, hotel rates, profiling, sampling, ranking and metrics."""
