"""Models trained on bar data. Both feature engineering and training are distributed with Spark."""
