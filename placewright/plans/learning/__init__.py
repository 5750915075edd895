"""Models trained on geocoded rows to make predictions for the remaining rows."""
