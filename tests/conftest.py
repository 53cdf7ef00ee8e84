from tests.fixtures import both_plans, data_dir, spark

__all__ = ["both_plans", "data_dir", "spark"]
