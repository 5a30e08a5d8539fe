"""DataFrame -> DataFrame operators; column names are parameters with the panel's defaults."""
