"""Song popularity prediction: training data, features, random forest, evaluation and inference."""
