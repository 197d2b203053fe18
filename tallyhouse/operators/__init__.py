"""DataFrame operators that keep partitions balanced under key skew."""
