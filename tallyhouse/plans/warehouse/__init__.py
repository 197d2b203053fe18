"""Sales warehouse jobs: table loads, dashboard views and key integrity checks."""
