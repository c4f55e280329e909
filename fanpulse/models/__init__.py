"""Models trained on tweets and match results. Feature engineering, training and scoring all run in Spark."""
