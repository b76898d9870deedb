"""Models fitted per pool, and the Spark jobs that train and apply them."""
