"""DataFrame-to-DataFrame operators: validation, features, profiles,
recommender, insights, splits, preprocessing, models and evaluation."""
