from tests.conftest import scratch, small_dir, spark, tables_dir  # shared fixtures

__all__ = ["scratch", "small_dir", "spark", "tables_dir"]
