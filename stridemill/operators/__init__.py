"""DataFrame transformations for ordering, windowing, sampling and metrics."""
