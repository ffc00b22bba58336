"""End-to-end jobs. Each public function takes ``(spark, data_dir)``: it reads the input tables
of ``data_dir`` with their declared schemas, runs the operators and returns the result
DataFrame. Jobs that write tables write them below the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a folder named after the input folder, or to an explicit
``out_dir``."""
