"""Grouping and sort keys for price data."""

# A market is one instance type in one region; it has one pool per availability zone that offers it.
MARKET = ("region", "instance_type")
POOL = (*MARKET, "az")

# Training and test rows of a pool form separate series, so neither leaks into the other's windows.
POOL_SPLIT = (*POOL, "split")

MARKET_DAY = (*MARKET, "date")
POOL_DAY = (*POOL, "date")

# Repeated polls share a timestamp; the load sequence number breaks ties.
POLL_ORDER = ("ts", "obs_id")

MARKET_SCHEMA = "region string, instance_type string"
POOL_SCHEMA = f"{MARKET_SCHEMA}, az string"
