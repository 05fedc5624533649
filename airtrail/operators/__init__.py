"""DataFrame-to-DataFrame operators: reshaping, filters, time axis, series."""
