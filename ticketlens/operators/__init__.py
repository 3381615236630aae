"""DataFrame operators grouped by domain (demand, territory, features, ...)."""
