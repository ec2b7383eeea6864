"""DataFrame -> DataFrame operators of the uptime computation."""
