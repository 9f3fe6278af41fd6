"""Jobs taking ``(spark, data_dir)``: they read the input tables and run one operator chain."""
