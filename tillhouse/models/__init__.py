"""Machine learning jobs on the cleaned tables. Feature engineering, training and scoring all run on Spark."""
