"""Jobs and named queries over a warehouse folder of tables."""
