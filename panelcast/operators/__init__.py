"""DataFrame -> DataFrame operators for panel time series."""
