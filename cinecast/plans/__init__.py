"""Whole jobs over a folder of input tables.

Every public function here takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` (``<base_dir>/<table>.parquet``), writes its intermediate and result tables
to a fresh run folder under the session's shared folder, and returns its result as a
DataFrame."""
