"""Model training: feature stages, classifiers, seeded trials and model inspection."""
