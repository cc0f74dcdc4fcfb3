"""DataFrame -> DataFrame operators of the retail engine."""
