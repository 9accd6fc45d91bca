"""Models trained on the log, basket, friend graph and text datasets."""
