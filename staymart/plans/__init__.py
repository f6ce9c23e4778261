"""The star schema and the load plans that build, refresh, extend and recover it."""
