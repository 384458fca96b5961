"""Models trained on posts, picks and prices."""
