"""Models trained on account and login data. Feature engineering, training and scoring all run on Spark."""
